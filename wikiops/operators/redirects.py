"""Classification of new redirects that can be patrolled without manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    when,
)

from wikiops.conventions import MAIN, PROJECT, TRUSTED_LIST_PAGE
from wikiops.functions.expressions import contains_any
from wikiops.functions.name_lists import TRUSTED_LIST_MARKERS, Markers, listed_names
from wikiops.functions.redirects import (
    TITLE_RULES,
    TitleRule,
    first_matching_rule,
    snippet_target,
    extract_triage_snippet,
)
from wikiops.operators.pages import page_attribute, filter_pages, with_titles
from wikiops.operators.tuning import with_column_computed_once

# The reason logged when a redirect is patrolled because its editor is trusted.
TRUSTED_REASON = "Autopatrol redirect"


def clean_targets(redirects: DataFrame, snippet_col: str = "snippet") -> DataFrame:
    """Replace `snippet_col` with the redirect ``target`` parsed from it."""
    return redirects.withColumn("target", snippet_target(snippet_col)).drop(snippet_col)


def redirect_candidates(
    page: DataFrame, triage: DataFrame, revision: DataFrame, actor: DataFrame
) -> DataFrame:
    """Return the main-namespace redirects in the triage table, with target and last editor.

    Redirects with a missing snippet, current revision or editor cannot be classified and are
    dropped. No revision text is read, and adaptive query execution handles the skew from prolific
    editors.
    """
    queue = triage.select(
        col("ptrp_page_id").alias("page_id"),
        extract_triage_snippet("ptrp_tags").alias("snippet"),
        col("ptrp_reviewed").alias("reviewed"),
        expr("ptrp_deleted = 1 AS flagged"),
        col("ptrp_created").alias("created_at"),
    ).filter("snippet IS NOT NULL")
    revision_metadata = revision.selectExpr(
        "rev_id AS page_latest", "rev_actor AS actor_id", "rev_timestamp AS saved_at"
    )
    editors = actor.selectExpr(
        "actor_id", "actor_name AS user_name", "actor_user AS user_id"
    )
    return (
        with_titles(filter_pages(page, [MAIN], redirect=True))
        .select("page_id", "title", "page_latest")
        .join(clean_targets(queue), "page_id")
        .join(revision_metadata, "page_latest")
        .join(editors, "actor_id")
        .drop("page_latest")
    )


def parse_list_revisions(
    revision: DataFrame, markers: Markers = TRUSTED_LIST_MARKERS
) -> DataFrame:
    """Keep revisions that contain a complete list, replacing the text with parsed ``entries``."""
    text = col("rev_text")
    candidates = revision.filter(contains_any(text, (start for start, _ in markers)))
    parsed = with_column_computed_once(
        candidates, "entries", listed_names(text, markers)
    )
    return parsed.filter("entries IS NOT NULL").drop("rev_text")


def extract_list(
    revision: DataFrame, markers: Markers = TRUSTED_LIST_MARKERS
) -> DataFrame:
    """Return (``rev_id``, ``pos``, ``page_id``, ``entry``) for each line of a revision's list."""
    return (
        parse_list_revisions(revision, markers)
        .select("rev_id", "rev_page", posexplode("entries").alias("pos", "entry"))
        .selectExpr("rev_id", "pos", "rev_page AS page_id", "entry")
    )


def trusted_names(
    page: DataFrame, revision: DataFrame, list_page: str = TRUSTED_LIST_PAGE
) -> DataFrame:
    """Return each ``user_name`` on the current trusted list; empty if missing or malformed."""
    is_current = col("rev_id") == page_attribute(
        page, PROJECT, list_page, "page_latest"
    )
    entries = listed_names(col("rev_text"))
    return revision.filter(is_current).select(
        explode(array_distinct(entries)).alias("user_name")
    )


def classify_redirects(
    redirects: DataFrame, rules: Sequence[TitleRule] = TITLE_RULES
) -> DataFrame:
    """Add the first ``rule`` that matches ``title`` as a trivial variant of ``target``, or null."""
    return with_column_computed_once(
        redirects, "rule", first_matching_rule(col("title"), col("target"), rules)
    )


def flag_trusted(redirects: DataFrame, trusted_users: DataFrame) -> DataFrame:
    """Add a ``trusted`` flag by looking up ``user_name`` in the result of `trusted_names`.

    The names are parsed from a single revision's text, which bounds the broadcast size.
    """
    lookup = broadcast(trusted_users.withColumn("trusted", lit(True)))
    joined = redirects.join(lookup, "user_name", "left")
    return joined.withColumn("trusted", isnotnull("trusted"))


def with_patrol_reason(
    redirects: DataFrame,
    trusted_users: DataFrame,
    rules: Sequence[TitleRule] = TITLE_RULES,
) -> DataFrame:
    """Add ``trusted``, ``rule`` and the patrol ``reason``, null if manual review is required.

    `redirects` may be a streaming DataFrame.
    """
    reason = when(col("trusted"), TRUSTED_REASON).otherwise(col("rule"))
    return classify_redirects(flag_trusted(redirects, trusted_users), rules).withColumn(
        "reason", reason
    )
