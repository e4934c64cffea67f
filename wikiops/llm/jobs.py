"""Jobs that run each operator on a full corpus with production settings and return a DataFrame.

`source` is a directory containing the Parquet table ``documents`` and, where needed, ``benchmark``,
``labels``, ``pages`` and ``embeddings``. Texts and token ids are reported as digests; call the
operators directly to get the full values.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    when,
    xxhash64,
)

from wikiops.llm.alignment import TokenAligner
from wikiops.llm.bpe import BytePairTokenizer
from wikiops.llm.decontamination import flag_contaminated
from wikiops.llm.hard_negatives import mine_hard_negatives
from wikiops.llm.line_dedup import MIN_PASSAGE_BYTES, deduplicate_units
from wikiops.llm.near_duplicates import similarity_classes
from wikiops.llm.quality_ranker import score_quality
from wikiops.llm.quality_rules import judge_quality
from wikiops.llm.sharding import assign_shards
from wikiops.llm.spans import total_length
from wikiops.llm.suffix_dedup import find_repeats
from wikiops.llm.tables import read_table, checkpoint_step, text_bytes
from wikiops.llm.token_counts import count_tokens
from wikiops.llm.toxicity import fit_toxicity, score_toxicity
from wikiops.llm.url_filter import (
    ALLOW,
    BLOCK,
    filter_urls,
    fit_url_model,
    extract_host,
    label_by_content,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
SHARDS, RECORD_OVERHEAD_BYTES = 24, 8
FOLDS, QUALITY_CUTOFF = 5, 0.3
TOXICITY_FOLDS = 4
TOXICITY_HELD_OUT = 2
TOXICITY_CUTOFF = 0.3
ANCHOR_EVERY = 100
MISLABELLED_EVERY = 7
LABELS = 10
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _n_bytes() -> Column:
    return length(text_bytes()).cast("bigint").alias("n_bytes")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Apply the quality rules to each document and return the verdict and underlying counts."""
    return judge_quality(_read_texts(spark, source)).drop("text", "clean_text")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return similarity_classes(_read_texts(spark, source)).drop("text")


def token_round_trips(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    tokenizer = BytePairTokenizer(spark, tokenizer_path(RANKS_FILE, tokenizers))
    return tokenizer.encode(
        _read_texts(spark, source), ("packed_ids", "decoded")
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    benchmark_df = read_table(spark, source, "benchmark")
    return flag_contaminated(_read_texts(spark, source), benchmark_df).drop("text")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a junk URL classifier.

    One fold of hosts is ``held_out`` from training so that its verdicts can be evaluated against
    the content-based label ``is_junk``.
    """
    pages_df = read_table(spark, source, "pages").select("page_id", "url", "html")
    held_out = _in_fold(0, FOLDS, extract_host(col("url")))
    labelled_df = checkpoint_step(
        label_by_content(pages_df).withColumn("held_out", held_out)
    ).rows
    verdicts_df = filter_urls(
        labelled_df, URL_RULES, fit_url_model(labelled_df.filter("NOT held_out"))
    )
    extra_cols = "block_probability", "held_out", "blocked AS is_junk"
    return verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "verdict", *extra_cols
    )


def shard_manifest(spark: SparkSession, source: str, shards: int = SHARDS) -> DataFrame:
    """Assign documents to `shards` of nearly equal byte size, by language, source and size.

    The layout's ``law`` column is ``bytes``. Adding a shard moves every shard boundary, so
    ``grown_shard`` (a document's shard in a layout that stays stable as shards are added) is null.
    """
    manifest_df = read_table(spark, source, "documents").select(
        "doc_id",
        "lang",
        "source",
        (_n_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        xxhash64(text_bytes()).alias("text_hash"),
    )
    dimensions = ("lang", "source", "size")
    sharded_df = assign_shards(
        checkpoint_step(manifest_df).rows,
        col("size"),
        dimensions,
        col("text_hash"),
        shards,
    )
    layout_cols = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return sharded_df.selectExpr("doc_id", "size", "text_crc32", *layout_cols)


def token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed `TOKEN_LIMIT`."""
    counts_df = count_tokens(
        _read_texts(spark, source), tokenizer_path(TOKENIZER_FILE, tokenizers)
    )
    return counts_df.drop("text").withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return removal metrics for each document."""
    return find_repeats(_read_texts(spark, source)).select(
        "doc_id", *_removal_metrics(), sha2("kept_bytes", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for quality, holding out one fold of the labels for evaluation."""
    held_out = _in_fold(0, FOLDS)
    train_df = read_table(spark, source, "labels").filter(~held_out)
    scored_df = score_quality(
        _read_texts(spark, source), train_df, cutoff=QUALITY_CUTOFF
    )
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report the duplicate lines and passages removed from each document.

    Every occurrence of a line after the first is removed, regardless of length. ``n_passages``
    counts the spans that are too long to be just a header or footer.
    """
    passages = F.filter(
        "removed_spans", lambda span: span.end - span.start >= MIN_PASSAGE_BYTES
    )
    return deduplicate_units(_read_texts(spark, source)).select(
        "doc_id",
        *_removal_metrics(),
        size(passages).cast("bigint").alias("n_passages"),
        "removed_spans",
        sha2("clean_text", 256).alias("kept_sha256"),
    )


def token_alignments(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and compute link statistics.

    Alignment groups are reported as a digest of their notation, or as "" if there are no tokens.
    """
    paths = (tokenizer_path(name, tokenizers) for name in (TOKENIZER_FILE, PIECES_FILE))
    aligner = TokenAligner(spark, *paths)
    count_cols = ("n_a", "n_b", "n_groups")
    aligned_df = aligner.align(
        _read_texts(spark, source), (*count_cols, "notation", "packed_links")
    )
    digest = "if(n_groups > 0, sha2(notation, 256), '') AS groups_sha256"
    links_df = checkpoint_step(
        aligned_df.selectExpr("doc_id", *count_cols, digest, "packed_links")
    ).rows
    stats_df = aligner.with_link_statistics(links_df, aligner.link_counts(links_df))
    return stats_df.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity, holding out one fold of the labels for evaluation."""
    docs_df = _read_texts(spark, source)
    held_out = _in_fold(TOXICITY_HELD_OUT, TOXICITY_FOLDS)
    model = fit_toxicity(docs_df, read_table(spark, source, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_CUTOFF).cast("int").alias("predicted")
    scored_df = score_toxicity(docs_df, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def hard_negative_triplets(spark: SparkSession, source: str) -> DataFrame:
    """Mine hard negatives from all embeddings, using every hundredth row as an anchor.

    Every seventh row is reassigned to the next label, so the triplets include the label noise that
    a model must tolerate.
    """
    is_noisy = col("vec_id") % MISLABELLED_EVERY == 0
    label = col("label").cast("bigint")
    noisy_label = when(is_noisy, (label + 1) % LABELS).otherwise(label)
    vectors_df = read_table(spark, source, "embeddings").withColumn(
        "label", noisy_label
    )
    return mine_hard_negatives(vectors_df, col("vec_id") % ANCHOR_EVERY == 0)


def _in_fold(fold: int, n_folds: int, key: Column | None = None) -> Column:
    fold_key = col("doc_id").cast("string") if key is None else key
    return coalesce(crc32(fold_key) % n_folds == fold, lit(False))


def _removal_metrics() -> list[Column]:
    spans = col("removed_spans")
    n_spans = size(spans).cast("bigint").alias("n_spans")
    return [_n_bytes(), total_length(spans).alias("n_removed"), n_spans]
