from pyspark.sql.functions import lit

from tests import plain_rewrites
from tests.results import rows, run_reference_sql, read_output, values
from wikiops.conventions import (
    BROKEN_STUB_TEMPLATES,
    CATEGORIZED_DRAFTS,
    DRAFT,
    PROJECT,
    SANDBOX,
    TEMPLATE,
)
from wikiops.operators.edits import apply_edits
from wikiops.plans.categories.refresh import refresh_categories_after_edits
from wikiops.plans.rewrites import tasks
from wikiops.plans.rewrites.scheduled import (
    apply_page_edits,
    disable_draft_categories,
    fix_stub_names,
    preview_edits,
    reset_sandbox_pages,
)
from wikiops.plans.rewrites.sweeps import (
    find_repeating_edits,
    rewrite_outside_protected_spans,
)
from wikiops.sources.snapshot import Snapshot

WRAPPED_CATEGORY = "{{Draft categories|\n[[Category:A]]}}\n"


def draft(wiki, title, text="[[Category:A]]", categories=()):
    return wiki.page(title, text, DRAFT, categories=[CATEGORIZED_DRAFTS, *categories])


def test_only_changed_and_current_pages_are_saved_and_only_once(spark, wiki, output):
    fixed = draft(wiki, "A_b")
    overtaken = draft(wiki, "B")
    deleted = draft(wiki, "C")
    clean = draft(wiki, "D", WRAPPED_CATEGORY)
    draft(wiki, "Hidden", None)
    wiki.event(fixed, kind="log")
    wiki.event(overtaken, "newer")
    wiki.event(deleted, kind="delete")

    for _ in range(2):
        planned = disable_draft_categories(spark, wiki.write(), output)

    assert values(planned, "page_id") == [fixed, overtaken, deleted, clean]
    assert rows(read_output(spark, output, "edits").drop("job")) == [
        (
            fixed,
            "Draft:A_b",
            wiki.latest[fixed],
            WRAPPED_CATEGORY,
            tasks.DRAFT_CATEGORY_SUMMARY,
            True,
        )
    ]


def test_an_edit_planned_on_an_older_snapshot_is_a_conflict(spark, wiki):
    page = draft(wiki, "A")
    newer = wiki.revision(page, "newer")
    before = Snapshot(spark, wiki.write())
    edits = tasks.plan_task_edits(before, tasks.draft_category_task(before))

    moved_on = before.page.withColumn("page_latest", lit(newer))
    merged = apply_edits(moved_on, before.revision, edits)

    assert rows(merged, "status", "minor", "page_text") == [("conflict", None, "newer")]


def test_a_sandbox_is_reset_even_without_text_or_feed(spark, wiki, output):
    wiki.page(f"{SANDBOX}/2", None, PROJECT)
    del wiki.tables["recentchanges"]

    reset_sandbox_pages(spark, wiki.write(), output, baseline="Play here")

    saved = rows(read_output(spark, output, "edits"), "new_text", "summary", "minor")
    assert saved == [("Play here", tasks.SANDBOX_SUMMARY, False)]


def test_a_dry_run_shows_both_texts(spark, wiki):
    wiki.page("X-stub", "{{s|name=Y}}", TEMPLATE, categories=[BROKEN_STUB_TEMPLATES])
    shown = rows(
        fix_stub_names(spark, wiki.write(), dry_run=True),
        "title",
        "old_text",
        "new_text",
    )
    assert shown == [
        ("Template:X-stub", "{{s|name=Y}}", "{{s|name={{subst:FULLPAGENAME}}}}")
    ]


def test_merging_edits_twice_gives_the_same_snapshot(spark, wiki, output):
    fixed = draft(wiki, "A")
    overtaken = draft(wiki, "B")
    other = wiki.page("C", "prose")
    wiki.event(overtaken, "newer")

    for _ in range(2):
        apply_page_edits(spark, wiki.write(), output)

    assert rows(
        read_output(spark, output, "page_texts"), "page_id", "status", "page_text"
    ) == [
        (fixed, "applied", WRAPPED_CATEGORY),
        (overtaken, "conflict", "[[Category:A]]"),
        (other, "untouched", "prose"),
    ]
    assert values(read_output(spark, output, "edits"), "page_id") == [fixed]
    assert values(read_output(spark, output, "conflicts"), "page_id") == [overtaken]


def test_a_callers_rewrite_spares_a_callers_spans(spark, wiki):
    page = draft(wiki, "A", "colour <q>colour</q> colour")
    draft(wiki, "B", "<q>colour</q>")
    rewritten = rewrite_outside_protected_spans(
        spark,
        wiki.write(),
        pattern="colour",
        replacement="color",
        protected="<q>[^<]*</q>",
    )
    assert rows(rewritten) == [(page, 1, 2, "color <q>colour</q> color")]


def test_repeating_edits_agree_with_running_plain_rewrites_again(
    spark, sample, awkward
):
    rewrites = {
        "disable_draft_categories": plain_rewrites.disable_categories,
        "release_closed_cases": plain_rewrites.release_holds,
    }
    for source in (sample, awkward):
        expected = []
        for job, rewrite in rewrites.items():
            for edit in run_reference_sql(source, job).to_pylist():
                first = edit["new_text"]
                if edit["changed"] and (second := rewrite(first)) != first:
                    sizes = len(first.encode()), len(second.encode())
                    expected.append(
                        (edit["page_id"], job, *sizes, rewrite(second) != second)
                    )
        assert rows(find_repeating_edits(spark, source)) == sorted(expected) != []


def test_refreshed_categories_take_fixed_pages_off_the_work_lists(spark, wiki, output):
    wiki.page("Box", "[[Category:B]]<noinclude>[[Category:A]]</noinclude>", TEMPLATE)
    text = "[[Category:A]][[Category:B]]\n[[Category:Drafts on oaks]]"
    fixed = draft(wiki, "Oak", text, ["A", "B", "Upkeep"])
    wiki.use_template(fixed, "Box")
    overtaken = draft(wiki, "Elm", categories=["A"])
    wiki.event(overtaken, "newer")
    source = wiki.write()

    changes = refresh_categories_after_edits(spark, source, output)

    assert rows(changes, "page_id", "category", "change") == [
        (fixed, "A", "removed"),
        (fixed, CATEGORIZED_DRAFTS, "removed"),
        (fixed, "B", "kept"),
        (fixed, "Drafts_on_oaks", "added"),
        (fixed, "Upkeep", "kept"),
    ]
    assert rows(
        Snapshot(spark, output, verify=True).categorylinks, "cl_from", "cl_to"
    ) == [
        *((fixed, category) for category in ("B", "Drafts_on_oaks", "Upkeep")),
        *((overtaken, category) for category in ("A", CATEGORIZED_DRAFTS)),
    ]
    assert values(preview_edits(spark, [output, source]), "page_id") == [overtaken]


def test_categories_go_with_a_dropped_template_or_a_wrapper_that_holds_braces(
    spark, wiki
):
    sandbox = wiki.page(SANDBOX, "{{Box}}", PROJECT, categories=["B", "Sandboxes"])
    for template, category in {"Box": "B", "Graffiti_wall_header": "Sandboxes"}.items():
        wiki.page(template, f"[[Category:{category}]]", TEMPLATE)
        wiki.use_template(sandbox, template)
    wrapped = draft(wiki, "Oak", "[[Category:A]][[Category:{{X|{{{1}}}}}]]", ["A"])

    changes = refresh_categories_after_edits(spark, wiki.write(), dry_run=True)

    assert rows(changes, "page_id", "category", "change") == [
        (sandbox, "B", "removed"),
        (sandbox, "Sandboxes", "kept"),
        (wrapped, "A", "removed"),
        (wrapped, CATEGORIZED_DRAFTS, "removed"),
    ]
