"""Join helpers for revision text, which accounts for nearly all of a wiki's data volume."""

from pyspark.sql import DataFrame

from wikiops.functions.expressions import text_digest
from wikiops.operators.pages import PAGE_NAME_KEY, page_name_lookup
from wikiops.operators.pruning import prefilter_by_ids
from wikiops.operators.tuning import prepare_for_skew_join


def with_text(
    df: DataFrame,
    revision: DataFrame,
    rev_id_col: str = "page_latest",
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Add ``page_text``, the text of the revision in `rev_id_col`; null if missing or hidden.

    Other revisions are pruned at scan time, which requires evaluating `df` first. If a DataFrame
    with the same revision ids is cheaper to compute, pass it as `wanted`.
    """
    pruned = prefilter_by_ids(
        revision, "rev_id", (df if wanted is None else wanted).select(rev_id_col)
    )
    texts = pruned.select("rev_id", "rev_text").toDF(rev_id_col, "page_text")
    # Force a sort-merge join: text compresses so well that file sizes could trigger a broadcast.
    return df.join(texts.hint("merge"), rev_id_col, "left").select(
        *df.columns, "page_text"
    )


def with_text_by_name(df: DataFrame, page: DataFrame, revision: DataFrame) -> DataFrame:
    """Add ``page_id``, ``page_latest`` and ``page_text`` by page name; null if no page matches."""
    return with_text(
        df.join(prepare_for_skew_join(page_name_lookup(page)), PAGE_NAME_KEY, "left"),
        revision,
    )


def revision_digests(revision: DataFrame) -> DataFrame:
    """Return the ``rev_id`` and text ``digest`` of each revision whose text isn't hidden."""
    visible = revision.filter("rev_text IS NOT NULL")
    return visible.select("rev_id", text_digest("rev_text").alias("digest"))
