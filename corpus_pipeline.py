"""Convert raw documents to token IDs: clean, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and the corpus directory. Its result is written as
Parquet to the shared checkpoint directory and read back, so no stage is computed twice and losing
an executor only recomputes part of the current stage.

No stage truncates long texts, and empty input produces empty output. All but the last stage pass
extra columns through unchanged, regardless of name; only ``n_chars`` is updated to match the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from wikiops.llm.bpe import BytePairTokenizer
from wikiops.llm.decontamination import drop_contaminated
from wikiops.llm.jobs import RANKS_FILE, tokenizer_path
from wikiops.llm.near_duplicates import drop_near_duplicates
from wikiops.llm.quality_rules import clean_documents
from wikiops.llm.suffix_dedup import remove_repeats
from wikiops.llm.tables import read_table, checkpoint_step, text_bytes


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate and noisy lines, and drop documents that fail the quality rules.

    Null and empty texts are dropped. Rules apply per row, so duplicate rows get the same result.
    """
    return clean_documents(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each cluster.

    Null IDs sort last, and duplicate rows collapse to one. Texts without words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring and drop documents that become empty.

    Duplicate rows count as separate occurrences. Texts that were already null or empty are kept.
    """
    return remove_repeats(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose current or original (``documents``) text contains a ``benchmark`` item.

    Substring deduplication removes an item shared by several documents but leaves its context, such
    as the answer. Rows that share an ID are dropped together, and rows with a null ID are checked
    on their current text only. Null and empty texts never match an item.
    """
    benchmark, originals = (
        read_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return drop_contaminated(docs, benchmark, originals=originals)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and the round-trip flag ``decode_to_text``.

    Produces one row per input row; null and empty texts have no tokens. Extra columns are dropped.
    """
    tokenizer = BytePairTokenizer(spark, tokenizer_path(RANKS_FILE))
    return tokenizer.encode(docs, ("token_ids", "decoded")).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_bytes()).alias("decode_to_text"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the ``documents`` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = checkpoint_step(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.discard()
    return docs
