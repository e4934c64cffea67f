from tests.results import document, rows, read_output
from tests.wiki_builder import at
from wikiops.conventions import CATEGORY, CONTAINER_CATEGORIES, DRAFT, ORPHANS, TALK
from wikiops.plans.reports.follow_up import draft_report_changes
from wikiops.plans.reports.ranked import (
    draft_polluted_categories,
    linked_orphans,
    populated_container_categories,
)

DRAFT_REPORT_HEADER = (
    "Categories that contain pages in the (main) namespace and the draft namespaces; "
    "data as of <onlyinclude>~~~~~</onlyinclude>. Updated by ~~~.\n\n"
    '{| class="wikitable sortable" \n! Category !! Drafts\n'
)


def test_draft_report_is_published_then_overwritten_by_empty_report(
    spark, wiki, empty, output
):
    wiki.page("One", namespace=DRAFT, categories=["PAGES", "A_b", "AB", "Aircraft"])
    wiki.page("Two", namespace=DRAFT, redirect=1, categories=["PAGES"])
    wiki.page("Article", categories=["AB"])

    report_df = draft_polluted_categories(spark, wiki.write(), output)

    assert rows(report_df) == [(1, "PAGES", 2), (2, "AB", 1), (3, "A b", 1)]
    assert document(
        spark, output, "draft_polluted_categories"
    ) == DRAFT_REPORT_HEADER + (
        "|-\n| [[:Category:PAGES]] || 2\n|-\n| [[:Category:AB]] || 1\n"
        "|-\n| [[:Category:A b]] || 1\n|}"
    )
    draft_polluted_categories(spark, empty, output)
    assert (
        document(spark, output, "draft_polluted_categories")
        == DRAFT_REPORT_HEADER + "|}"
    )


def test_container_category_counts_direct_pages_once(spark, wiki):
    wiki.page("Box", namespace=CATEGORY, categories=[CONTAINER_CATEGORIES])
    wiki.page("Box", namespace=TALK, categories=[CONTAINER_CATEGORIES])
    for member_type in ("page", "page", "subcat", "file", ""):
        wiki.categorize(wiki.new_id(), "Box", member_type)

    report_df = populated_container_categories(spark, wiki.write(), dry_run=True)
    assert rows(report_df) == [(1, "Box", 2)]


def test_linked_orphans_counts_self_links_and_groups_by_title(spark, wiki):
    orphan, other_orphan = (
        wiki.page(title, categories=[ORPHANS]) for title in ("Lone_oak", "Elm")
    )
    talk_page = wiki.page("Lone_oak", namespace=TALK, categories=[ORPHANS])
    wiki.link(orphan, orphan, other_orphan)
    wiki.link(wiki.page("Forest"), orphan, talk_page, other_orphan)
    wiki.link(wiki.page("Oak", redirect=1), orphan, other_orphan)
    wiki.link(talk_page, orphan, other_orphan)
    source = wiki.write()

    assert rows(linked_orphans(spark, source, dry_run=True)) == [(1, "Lone oak", 3)]
    assert rows(linked_orphans(spark, source, min_links=2, dry_run=True))[1] == (
        2,
        "Elm",
        2,
    )


def test_merging_same_period_is_idempotent(spark, wiki, output):
    drafts = [wiki.page(f"D{n}", namespace=DRAFT) for n in range(2)]
    wiki.categorize(drafts[0], "Old", time=at(days=-2, microseconds=-1))
    for draft in drafts:
        wiki.categorize(draft, "New", time=at(days=-2))

    for _ in range(2):
        changes_df = draft_report_changes(spark, wiki.write(), output)
        assert rows(changes_df) == [(1, "New", 2, None, 2), (2, "Old", 1, 1, 0)]
        assert rows(read_output(spark, output, "previous_counts")) == [("Old", 1)]
        assert rows(read_output(spark, output, "counts"), "cl_to", "drafts") == [
            ("New", 2),
            ("Old", 1),
        ]
