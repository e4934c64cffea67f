"""The four ranked reports, each published as a wiki page with a sortable table."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wikiops.conventions import (
    CONTAINER_CATEGORIES,
    DISAMBIGUATION_CATEGORIES,
    DRAFT,
    ORPHANS,
    REPORT_PAGE_PREFIX,
)
from wikiops.operators.categories import (
    category_members,
    count_members,
    exclude_substrings,
    memberships_in_namespace,
    page_memberships,
    member_titles,
)
from wikiops.operators.links import in_degree, count_incoming_links, link_targets
from wikiops.operators.reports import rank_report, render_table_report
from wikiops.session import map_concurrently
from wikiops.sinks.documents import PageEdit, Text
from wikiops.sinks.output import Destination, Output
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot

# A page with at least this many incoming article links is not considered an orphan.
MIN_LINKS = 3


@dataclass(frozen=True)
class Report:
    """A report's aggregation and format. `count` returns two columns: a stored title and a count.

    The report is published to `subpage` under the report prefix, citing its approved `task` number.
    """

    name: str
    count: Callable[[Snapshot], DataFrame]
    intro: str
    headers: tuple[str, str]
    subpage: str
    task: int
    link_prefix: str = ":Category:"

    @property
    def page(self) -> str:
        """The title of the report's default target page."""
        return REPORT_PAGE_PREFIX + self.subpage

    def edit(self, target_page: str) -> PageEdit:
        """Return the edit metadata for publishing the report to `target_page`."""
        return PageEdit(target_page, f"Task {self.task}: Update database report")

    def rank(self, wiki: Snapshot) -> DataFrame:
        """Compute the report's counts and rank the rows."""
        counts = self.count(wiki)
        return rank_report(counts, *counts.columns)

    def render(self, ranked: DataFrame) -> DataFrame:
        """Render the ranked rows as the lines of the report page."""
        return render_table_report(ranked, self.intro, self.headers, self.link_prefix)

    def run(
        self, wiki: Snapshot, output: Destination, page: str, dry_run: bool
    ) -> DataFrame:
        """Rank the report and overwrite its output document as an edit to `page`."""
        ranked = self.rank(wiki)
        if not dry_run:
            document = Output(wiki.spark, output).document(self.name)
            document.replace(Text(self.render(ranked)), self.edit(page))
        return ranked


def find_drafts_in_content_categories(wiki: Snapshot) -> DataFrame:
    """Return draft memberships in content categories, as counted by the draft report."""
    content = exclude_substrings(wiki.categorylinks, "cl_to")
    return memberships_in_namespace(content, wiki.page, DRAFT)


def _count_drafts(wiki: Snapshot) -> DataFrame:
    return count_members(find_drafts_in_content_categories(wiki)).toDF(
        "category", "drafts"
    )


def _count_pages_under(parent: str, wiki: Snapshot) -> DataFrame:
    # Aggregate before joining so that even a very large category contributes only one row.
    counts = count_members(page_memberships(wiki.categorylinks))
    titles = member_titles(wiki.page, wiki.categorylinks, parent)
    return counts.join(titles, "cl_to").toDF("category", "members")


def _count_orphan_links(wiki: Snapshot, min_links: int = MIN_LINKS) -> DataFrame:
    orphans = category_members(wiki.page, wiki.categorylinks, ORPHANS)
    counts = count_incoming_links(
        link_targets(orphans, wiki.linktarget), wiki.pagelinks, wiki.page
    )
    return in_degree(counts, min_links).toDF("title", "links")


DRAFT_REPORT = Report(
    "draft_polluted_categories",
    _count_drafts,
    "Categories that contain pages in the (main) namespace and the draft namespaces",
    ("Category", "Drafts"),
    subpage="Polluted categories (2)",
    task=28,
)
CONTAINER_REPORT = Report(
    "populated_container_categories",
    partial(_count_pages_under, CONTAINER_CATEGORIES),
    "Container categories that contain pages",
    ("Category", "Pages"),
    subpage="Polluted categories (3)",
    task=30,
)
DISAMBIGUATION_REPORT = Report(
    "populated_disambiguation_categories",
    partial(_count_pages_under, DISAMBIGUATION_CATEGORIES),
    "Disambiguation categories that contain pages",
    ("Category", "Pages"),
    subpage="Polluted categories (4)",
    task=59,
)
ORPHAN_REPORT = Report(
    "linked_orphans",
    _count_orphan_links,
    "Pages tagged as orphans with 2 or more incoming links",
    ("Page", "Links"),
    subpage="Orphans with incoming links",
    task=55,
    link_prefix="",
)
REPORTS = (DRAFT_REPORT, CONTAINER_REPORT, DISAMBIGUATION_REPORT, ORPHAN_REPORT)


def draft_polluted_categories(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target_page: str = DRAFT_REPORT.page,
    dry_run: bool = False,
) -> DataFrame:
    """Rank content categories by the number of drafts they contain.

    Readers browsing a category shouldn't see unfinished pages. Maintenance categories are
    excluded by name. Returns ``pos``, ``category`` and ``drafts``.
    """
    return DRAFT_REPORT.run(open_snapshot(spark, source), output, target_page, dry_run)


def populated_container_categories(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target_page: str = CONTAINER_REPORT.page,
    dry_run: bool = False,
) -> DataFrame:
    """Rank container categories by the number of pages they directly contain.

    A container should hold only subcategories. Returns ``pos``, ``category`` and ``members``.
    """
    return CONTAINER_REPORT.run(
        open_snapshot(spark, source), output, target_page, dry_run
    )


def populated_disambiguation_categories(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target_page: str = DISAMBIGUATION_REPORT.page,
    dry_run: bool = False,
) -> DataFrame:
    """Rank disambiguation categories by the number of pages they contain.

    These categories only point to more specific ones and should be empty. Returns ``pos``,
    ``category`` and ``members``.
    """
    return DISAMBIGUATION_REPORT.run(
        open_snapshot(spark, source), output, target_page, dry_run
    )


def linked_orphans(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    min_links: int = MIN_LINKS,
    target_page: str = ORPHAN_REPORT.page,
    dry_run: bool = False,
) -> DataFrame:
    """Rank pages tagged as orphans by their number of incoming article links.

    Self-links are included, links from redirects are excluded, and counts for the same title are
    summed across namespaces. Returns ``pos``, ``title`` and ``links`` for each title with at least
    `min_links` links.
    """
    report = replace(
        ORPHAN_REPORT, count=partial(_count_orphan_links, min_links=min_links)
    )
    return report.run(open_snapshot(spark, source), output, target_page, dry_run)


def render_report_pages(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Publish all four ranked reports and return one row per rendered line.

    Returns ``report``, ``line_no`` and ``line``.
    """
    wiki = open_snapshot(spark, source)

    def publish(report: Report) -> DataFrame:
        lines = report.render(report.run(wiki, output, report.page, dry_run))
        return lines.select(lit(report.name).alias("report"), "line_no", "line")

    return reduce(DataFrame.union, map_concurrently(spark, publish, REPORTS))
