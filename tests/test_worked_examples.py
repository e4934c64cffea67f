"""Test each job against a small synthetic wiki and manually computed expected rows.

Each example function is named after its job, populates a wiki and returns the expected rows.
"""

from collections import Counter
from datetime import date

import pytest

from tests.results import started_early, count_rows
from tests.wiki_builder import OLD_TIMESTAMP, WikiBuilder, at, name_list
from wikiops.catalog import JOBS
from wikiops.conventions import (
    BROKEN_STUB_TEMPLATES,
    CATEGORIZED_DRAFTS,
    CATEGORY,
    CONTAINER_CATEGORIES,
    DISAMBIGUATION_CATEGORIES,
    DRAFT,
    MAIN,
    NOTICEBOARD,
    ORPHANS,
    PROJECT,
    REMINDER_TEMPLATE,
    TALK,
    TEMPLATE,
    USER,
    USER_TALK,
)
from wikiops.operators.reminders import CLOSING, GREETING

EXAMPLES = {}

DO_NOT_ARCHIVE_MARKER = "<!-- [[User:DoNotArchiveUntil]] -->{{User:ClueBot III/DoNotArchiveUntil|17}}<!-- x -->"
WRAPPED_CATEGORY = "{{Draft categories|\n[[Category:A]]}}\n"
# Valid JSON values that exceed typical parser limits on number length and nesting depth.
OVERSIZED_JSON_VALUES = f"{'9' * 1001}, {'[' * 1001}{']' * 1001}"
MISSING_ID = 404


def example(fill):
    EXAMPLES[fill.__name__] = fill
    return fill


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        wiki = WikiBuilder(base_dir / name)
        expected = EXAMPLES[name](wiki)
        return count_rows(JOBS[name](spark, wiki.write()).toArrow()), Counter(expected)

    with started_early(request, run_example) as futures:
        yield futures


def january(day):
    return date(2024, 1, day)


def status_template(status):
    return "{{DR case status|" + status + "}}"


def add_category(wiki, title, *parents):
    page = wiki.page(title, namespace=CATEGORY)
    for parent in parents:
        wiki.categorize(page, parent, "subcat")
    return page


def get_last_event(wiki):
    return wiki.tables["recentchanges"][-1]


@example
def populated_disambiguation_categories(wiki):
    for title in ("A_b", "AB", "Big", "Empty"):
        add_category(wiki, title, DISAMBIGUATION_CATEGORIES)
    wiki.page("Big", namespace=TALK, categories=[DISAMBIGUATION_CATEGORIES])
    add_category(wiki, "Below", "Big", "Empty")
    wiki.page("Member", categories=["A_b", "AB", "Big", "Below"])
    wiki.categorize(MISSING_ID, "Big")
    return [(1, "Big", 2), (2, "AB", 1), (3, "A b", 1)]


@example
def render_report_pages(wiki):
    wiki.page("Oak", namespace=DRAFT, categories=["Old_trees"])
    orphan = wiki.page("Lone_pine", categories=[ORPHANS])
    for title in "ABC":
        wiki.link(wiki.page(title), orphan)
    reports = {
        "draft_polluted_categories": (
            "Categories that contain pages in the (main) namespace and the draft namespaces",
            ["! Category !! Drafts", "|-", "| [[:Category:Old trees]] || 1"],
        ),
        "populated_container_categories": (
            "Container categories that contain pages",
            ["! Category !! Pages"],
        ),
        "populated_disambiguation_categories": (
            "Disambiguation categories that contain pages",
            ["! Category !! Pages"],
        ),
        "linked_orphans": (
            "Pages tagged as orphans with 2 or more incoming links",
            ["! Page !! Links", "|-", "| [[Lone pine]] || 3"],
        ),
    }
    signature = "; data as of <onlyinclude>~~~~~</onlyinclude>. Updated by ~~~."
    table_start = '{| class="wikitable sortable" '
    return [
        (report, line_number, line)
        for report, (intro, table) in reports.items()
        for line_number, line in enumerate(
            [intro + signature, "", table_start, *table, "|}"], start=1
        )
    ]


@example
def misfiled_page_worklist(wiki):
    add_category(wiki, "Trees", CONTAINER_CATEGORIES)
    draft = wiki.page(
        "Oak", namespace=DRAFT, categories=["Trees"], actor=wiki.editor("Ada")[0]
    )
    wiki.categorize(MISSING_ID, "Trees", time=at())
    return [
        (
            "draft_polluted_categories",
            "Trees",
            draft,
            DRAFT,
            "Oak",
            OLD_TIMESTAMP,
            "Ada",
        ),
        (
            "populated_container_categories",
            "Trees",
            draft,
            DRAFT,
            "Oak",
            OLD_TIMESTAMP,
            "Ada",
        ),
        ("populated_container_categories", "Trees", MISSING_ID, None, None, at(), None),
    ]


@example
def mixed_namespace_categories(wiki):
    wiki.page("Oak", categories=["Trees", "Clean", "Aircraft"])
    wiki.page("Oaks", redirect=1, categories=["Trees"])
    wiki.page("Elm", namespace=DRAFT, categories=["Trees", "Unborn", "Aircraft"])
    wiki.page("Ada", namespace=USER, categories=["Trees"])
    wiki.page("Oak", namespace=TALK, categories=["Trees", "Clean"])
    return [("Trees", 2, 1, 1, 0.5)]


@example
def excluded_draft_categories(wiki):
    wiki.page(
        "Jet", namespace=DRAFT, categories=["Pages_with_aircraft", "Aircraft", "PAGES"]
    )
    wiki.page("Kite", categories=["Aircraft", "Redirects"])
    return [
        ("Pages_with_aircraft", "raft,Pages,with", 1, 0),
        ("Aircraft", "raft", 1, 1),
    ]


@example
def review_backlog_by_day(wiki):
    for i, (status, review_day_offset) in enumerate(
        [(0, None), (1, -1), (2, -9), (3, -1)]
    ):
        page = wiki.page(f"A{i}")
        updated_at = review_day_offset and at(days=review_day_offset)
        wiki.add("pagetriage_page", page, status, None, at(days=-3), updated_at, 0, [])
    wiki.triage(wiki.page("R", redirect=1), time=at(seconds=-1))
    wiki.triage(wiki.page("D", namespace=DRAFT))
    article_rows = [(False, january(12), 3, 1, 2), (False, january(14), 0, 1, 1)]
    return [*article_rows, (True, january(14), 1, 0, 1)]


@example
def global_group_reviews(wiki):
    _, ada = wiki.editor("Ada", ["sysop", "autoreviewer"], ["steward", "steward"])
    _, bo = wiki.editor("Bo", ["patroller"], ["steward", "ombuds"])
    wiki.editor("Cy", global_groups=["steward", None])
    for i, (reviewer, status) in enumerate([(ada, 1), (ada, 2), (bo, 3), (bo, 0)]):
        wiki.triage(wiki.page(f"A{i}"), status, reviewer)
    wiki.triage(wiki.page("D", namespace=DRAFT), 1, bo)
    return [
        ("steward", True, 1, 2, 0),
        ("steward", False, 2, 0, 1),
        ("ombuds", False, 1, 0, 1),
    ]


@example
def check_snapshot_references(wiki):
    page = wiki.page("Oak", categories=["Trees"], actor=wiki.editor("Ada")[0])
    wiki.revision(MISSING_ID, "", actor=MISSING_ID, parent=wiki.latest[page])
    for title in ("Trees", "Plants"):
        wiki.categorize(MISSING_ID, title)
    wiki.add("pagelinks", page, MAIN, MISSING_ID)
    wiki.poll(page, None, MISSING_ID)
    return [
        ("rev_page", 2, 1, 1),
        ("cl_from", 3, 2, 1),
        ("pl_from", 1, 0, 0),
        ("tl_from", 0, 0, 0),
        ("ptrp_page_id", 0, 0, 0),
        ("page_id", 1, 0, 0),
        ("page_latest", 1, 0, 0),
        ("rev_parent_id", 1, 0, 0),
        ("stable_revid", 0, 0, 0),
        ("revid", 1, 1, 1),
        ("pl_target_id", 1, 1, 1),
        ("rev_actor", 2, 1, 1),
    ]


@example
def index_current_texts(wiki):
    wiki.revision(wiki.page("Café", "é"), "an old text")
    wiki.page("Oak", "oak")
    wiki.page("Hidden", None)
    wiki.page("Ada", "", USER)
    return [(MAIN, 2, 5), (USER, 1, 0)]


@example
def release_closed_cases(wiki):
    unchanged_text = f"\n{status_template('rejected')}\n{DO_NOT_ARCHIVE_MARKER}\n{status_template('closed')}\n\n{DO_NOT_ARCHIVE_MARKER}"
    board = wiki.page(
        NOTICEBOARD,
        f"{status_template('Resolved')}\n{DO_NOT_ARCHIVE_MARKER}\n{DO_NOT_ARCHIVE_MARKER}{unchanged_text}",
        PROJECT,
    )
    unchanged_board = wiki.page(f"{NOTICEBOARD}/2", "quiet", PROJECT)
    wiki.page(f"{NOTICEBOARD}/3", None, PROJECT)
    wiki.page(
        f"{NOTICEBOARD}s",
        f"{status_template('closed')}\n{DO_NOT_ARCHIVE_MARKER}",
        PROJECT,
    )
    expected_text = (
        f"{status_template('Resolved')}\n{DO_NOT_ARCHIVE_MARKER}{unchanged_text}"
    )
    return [
        (board, f"Project:{NOTICEBOARD}", wiki.latest[board], expected_text, 1, True),
        (
            unchanged_board,
            f"Project:{NOTICEBOARD}/2",
            wiki.latest[unchanged_board],
            "quiet",
            0,
            False,
        ),
    ]


@example
def sweep_untracked_drafts(wiki):
    untracked = wiki.page("Missed", "[[Category:A]] and [[Category:A]]", DRAFT)
    wiki.page("Tracked", "[[Category:A]]", DRAFT, categories=[CATEGORIZED_DRAFTS])
    wiki.page("Moved", "[[Category:A]]", DRAFT, redirect=1)
    wiki.page("Tidy", WRAPPED_CATEGORY + "[[Category:Drafts on oaks]]", DRAFT)
    return [
        (
            untracked,
            wiki.latest[untracked],
            2,
            f"{WRAPPED_CATEGORY} and {WRAPPED_CATEGORY}",
        )
    ]


@example
def explode_reminder_schedules(wiki):
    entries = (
        '["2024-01-14", 1e400], ["2024-01-15", 12345678.5], ["2024-01-16", [ "😀" ]]'
    )
    page = wiki.page(
        "Ada_L/RemindMe.json",
        f'[{OVERSIZED_JSON_VALUES}, {entries}, ["2024-01-15", 0]]',
        USER,
    )
    wiki.page("Bo/RemindMe.json", '[["2024-01-15", "x"],]', USER)
    return [
        (page, 0, "Ada_L", None, None, "malformed"),
        (page, 1, "Ada_L", None, None, "malformed"),
        (page, 2, "Ada_L", january(14), "1e400", "past"),
        (page, 3, "Ada_L", january(15), "12345678.5", "due"),
        (page, 4, "Ada_L", january(16), '["😀"]', "future"),
        (page, 5, "Ada_L", january(15), None, "malformed"),
    ]


@example
def reminder_subscribers(wiki):
    wiki.editor("Ada L")
    wiki.subscribe("Ada_L", f"[{OVERSIZED_JSON_VALUES}]")
    wiki.subscribe("Bo", "['single']")
    wiki.subscribe("Cy", None)
    for user in ("Ada_L", "Di"):
        wiki.use_template(wiki.page(user, namespace=USER_TALK), REMINDER_TEMPLATE)
    return [
        ("Ada_L", 2, True, "ok", 2),
        ("Bo", 1, False, "invalid", None),
        ("Cy", 1, False, "unreadable", None),
        ("Di", 1, False, "missing", None),
    ]


@example
def send_due_reminders(wiki):
    wiki.subscribe("Ada", f'[{OVERSIZED_JSON_VALUES}, ["2024-01-15", "hi"]]')
    opt_in_page = wiki.tables["wiki_page"][0][0]
    heading = "Automatic reminder: 2024-01-15"
    return [
        (
            opt_in_page,
            2,
            "Ada",
            "hi",
            "User talk:Ada",
            heading,
            f"{GREETING}hi{CLOSING}",
        )
    ]


@example
def append_talk_messages(wiki):
    wiki.subscribe("Ada", f'[{OVERSIZED_JSON_VALUES}, ["2024-01-15", "hi"]]')
    section = f"== Automatic reminder: 2024-01-15 ==\n\n{GREETING}hi{CLOSING}"
    return [("User talk:Ada", None, True, 1, section)]


@example
def backfill_missed_reminders(wiki):
    page = wiki.subscribe(
        "Ada",
        f'[{OVERSIZED_JSON_VALUES}, ["2024-01-14", "hi"], ["2024-01-15", "not yet"]]',
    )
    return [("Ada", january(14), 2, wiki.latest[page], "hi")]


@example
def triaged_redirects(wiki):
    ada, _ = wiki.editor("Ada")
    redirect = wiki.page("Big_cat", redirect=1, actor=ada)
    wiki.triage(redirect, 2, snippet="#redirect A_b REDIRECT", flagged=1)
    wiki.triage(wiki.page("No_snippet", redirect=1, actor=ada))
    wiki.triage(wiki.page("Article", actor=ada), snippet="REDIRECT X")
    wiki.redirect("No_editor", "X", MISSING_ID)
    return [(redirect, "Big cat", "#A_b REDIRECT", "Ada", 2, True)]


@example
def classify_redirect_titles(wiki):
    ada, _ = wiki.editor("Ada")
    cases = [
        ("Mars (Disambiguation)", "Mars", "Rule A"),
        ("STRASSE", "Straße", "Rule B"),
        ("Boxes", "Box", "Rule C"),
        ("Hawaiʻi", "Hawai'i", "Rule D"),
        ("Lovelace, Ada", "Ada Lovelace", "Rule E"),
        ("Oaks", "List of oaks", "Rule F"),
        ("E-mail", "E mail", "Rule G"),
        ("Roe vs Wade", "Roe v. Wade", "Rule H"),
        ("The Hague", "Hague", "Rule I"),
        ("1914-18", "1914–18", "Rule J"),
        ("Leeds FC", "Leeds F.C.", "K"),
        ("Box", "Boxes", None),
        ("The Oaks", "Oak", None),
    ]
    return [
        (wiki.redirect(case[0].replace(" ", "_"), case[1], ada), *case)
        for case in cases
    ]


@example
def redirect_rule_yield(wiki):
    ada, bo, cy = (wiki.editor(name)[0] for name in ("Ada", "Bo", "Cy"))
    wiki.trust("Ada")
    wiki.redirect("Oaks", "Oak", ada)
    wiki.redirect("Elms", "Elm", bo, flagged=1)
    wiki.redirect("Firs", "Fir", cy, status=1)
    wiki.redirect("Pear", "Plum", bo)
    return [
        ("Autopatrol redirect", 1, 1, 0, 1, 0.0),
        ("Rule C", 2, 1, 1, 2, 0.5),
        ("none", 1, 1, 0, 1, 0.0),
    ]


@example
def trusted_list_nominees(wiki):
    wiki.trust("Listed")
    for name, redirect_count, flagged in [
        ("Sound", 10, 1),
        ("Rash", 9, 1),
        ("New", 4, 0),
        ("Listed", 5, 0),
    ]:
        actor, _ = wiki.editor(name)
        wiki.redirect(f"{name}s", name, actor, flagged=flagged)
        for i in range(1, redirect_count):
            wiki.redirect(f"{name}_{i}", "Elsewhere", actor, status=int(i > 3))
    return [("Sound", 10, 1, 3)]


@example
def near_miss_redirects(wiki):
    ada, _ = wiki.editor("Ada")
    missing_letter = wiki.redirect("COLOR", "Colour", ada)
    transposed = wiki.redirect("Teh", "The", ada)
    wiki.redirect("Kitten", "Sitting", ada)
    wiki.redirect("Oaks", "Oak", ada)
    wiki.redirect("Grey", "Gray", ada, status=1)
    return [(missing_letter, "COLOR", "Colour", 1), (transposed, "Teh", "The", 2)]


@example
def equivalent_title_groups(wiki):
    first = wiki.page("Søn_café")
    second = wiki.page("SON_CAFE", redirect=1)
    wiki.page("Son-cafe")
    wiki.page("Son_cafe", namespace=TALK)
    return [(first, "Søn café", first, 2, 1), (second, "SON CAFE", first, 2, 1)]


@example
def no_net_change_revisions(wiki):
    texts = ["good", "bad", None, None, "good", "good"]
    rev_ids = [
        wiki.revision(1, text, at(hours=hour)) for hour, text in enumerate(texts)
    ]
    wiki.revision(2, "good")
    imported_rev_id = wiki.revision(1, "bad", at(hours=-1))
    return [
        (rev_ids[1], 1, imported_rev_id, 1),
        (rev_ids[4], 1, rev_ids[0], 3),
        (rev_ids[5], 1, rev_ids[4], 0),
    ]


@example
def noticeboard_case_history(wiki):
    board = wiki.page(
        NOTICEBOARD,
        f"== Oak ==\n{status_template('open')}\n{DO_NOT_ARCHIVE_MARKER}",
        PROJECT,
        time=at(days=1),
    )
    elm_sections = f"== Elm ==\n{status_template('new')}\n{DO_NOT_ARCHIVE_MARKER}\n== Elm ==\n{status_template('closed')}"
    wiki.revision(
        board, f"== Oak ==\n{status_template('Failed')}\n{elm_sections}", at(days=2)
    )
    wiki.revision(board, f"== Talk ==\nNo case.\n{elm_sections}", at(days=3))
    return [
        (board, "Oak", at(days=1), at(days=2), at(days=2), "Failed", False),
        (board, "Elm", at(days=2), at(days=3), None, "new", True),
    ]


@example
def extract_trusted_lists(wiki):
    legacy_list = (
        "<!-- whitelist start -->\n* {{user2|Cy}} (trial)\n\nDi\n<!-- whitelist end -->"
    )
    old_rev_id = wiki.revision(1, legacy_list)
    new_rev_id = wiki.revision(2, legacy_list + name_list("Ada"))
    wiki.revision(3, "<!-- autopatrol list start -->\n" + legacy_list)
    return [
        (old_rev_id, 0, 1, "Cy (trial)"),
        (old_rev_id, 1, 1, ""),
        (old_rev_id, 2, 1, "Di"),
        (new_rev_id, 0, 2, "Ada"),
    ]


@example
def trusted_list_history(wiki):
    texts = [
        name_list("Ada", "Bo", "Bo"),
        None,
        name_list("Ada"),
        name_list("Ada", "Bo"),
    ]
    rev_ids = [wiki.revision(1, text, at(days=day)) for day, text in enumerate(texts)]
    return [
        (1, "Ada", rev_ids[0], at(), None, None),
        (1, "Bo", rev_ids[0], at(), rev_ids[2], at(days=2)),
        (1, "Bo", rev_ids[3], at(days=3), None, None),
    ]


@example
def redirects_trusted_when_saved(wiki):
    earlier_rev_id = wiki.revision(
        wiki.trust("Bo", time=at()), name_list("Ada"), at(days=-5)
    )

    def add_redirect(name, day):
        page = wiki.page(
            name, redirect=1, actor=wiki.editor(name)[0], time=at(days=day)
        )
        wiki.triage(page, snippet="REDIRECT X")
        return page, name, at(days=day)

    add_redirect("Cy", -1)
    return [
        (*add_redirect("Ada", -5), earlier_rev_id, True, False),
        (*add_redirect("Bo", -6), None, False, True),
    ]


@example
def stub_fix_reach(wiki):
    stub, other_stub, unused_stub = (
        wiki.page(title, namespace=TEMPLATE, categories=[BROKEN_STUB_TEMPLATES])
        for title in ("Stub", "Twin", "Unused")
    )
    uses_both = wiki.page("Oak")
    uses_other = wiki.page("Elm")
    redirect = wiki.page("Oaks", redirect=1)
    for page in (other_stub, uses_both, stub):
        wiki.use_template(page, "Stub")
    for page in (stub, uses_both, uses_other, redirect):
        wiki.use_template(page, "Twin")
    return [(stub, 2, 4, 2), (other_stub, 4, 4, 2), (unused_stub, 0, 0, 0)]


@example
def container_category_descendants(wiki):
    add_category(wiki, "Plants", CONTAINER_CATEGORIES)
    add_category(wiki, "Trees", CONTAINER_CATEGORIES, "Plants", "Oaks")
    add_category(wiki, "Oaks", CONTAINER_CATEGORIES, "Trees")
    add_category(wiki, "Cork_oaks", "Oaks")
    add_category(wiki, "Bare", CONTAINER_CATEGORIES)
    wiki.page("Moss", categories=["Plants"])
    wiki.page("Cork", categories=["Trees", "Cork_oaks"])
    wiki.categorize(MISSING_ID, "Cork_oaks")
    cycle_rows = [("Trees", 2, 2, 1, 2), ("Oaks", 2, 1, 0, 2)]
    return [("Plants", 3, 3, 1, 3), *cycle_rows, ("Bare", 0, 0, 0, 0)]


@example
def category_cycles(wiki):
    first = add_category(wiki, "One", "Two")
    second = add_category(wiki, "Two", "One", "Between")
    add_category(wiki, "Between", "Self")
    self_loop = add_category(wiki, "Self", "Self")
    return [
        (first, "One", first, 2),
        (second, "Two", first, 2),
        (self_loop, "Self", self_loop, 1),
    ]


@example
def orphan_tag_corrections(wiki):
    mistagged, orphan = (
        wiki.page(title, categories=[ORPHANS]) for title in ("Famous", "Lonely")
    )
    self_linked = wiki.page("Vain")
    linked = wiki.page("Plain")
    wiki.link(self_linked, mistagged, self_linked, linked)
    wiki.link(linked, mistagged)
    wiki.link(orphan, mistagged)
    wiki.link(wiki.page("Alias", redirect=1), orphan)
    return [
        (mistagged, 3, True, "remove"),
        (orphan, 0, True, None),
        (self_linked, 0, False, "add"),
        (linked, 1, False, None),
    ]


@example
def orphans_linked_via_redirects(wiki):
    orphan, other_orphan = (
        wiki.page(title, categories=[ORPHANS]) for title in ("Lone_pine", "Other")
    )
    redirect = wiki.page("Alias", redirect=1)
    double_redirect = wiki.page("Double", redirect=1)
    wiki.link(redirect, orphan)
    wiki.link(double_redirect, redirect)
    wiki.link(orphan, redirect)
    wiki.link(wiki.page("Both"), orphan, redirect, other_orphan)
    wiki.link(wiki.page("Indirect"), redirect)
    wiki.link(wiki.page("Far"), double_redirect)
    return [(orphan, "Lone_pine", 1, 2, 2)]


@example
def suggest_orphan_link_sources(wiki):
    orphan = wiki.page("Orphan", categories=[ORPHANS, "A", "B"])
    backlink_source = wiki.page("Back", categories=["A", "B"])
    ineligible = [
        backlink_source,
        wiki.page("Peer", categories=[ORPHANS, "A"]),
        wiki.page("Unrelated"),
    ]
    weak_matches = [wiki.page(f"Loose{i}", categories=["A"]) for i in range(3)]
    best_match = wiki.page("Close", categories=["A", "B"])
    wiki.link(orphan, *ineligible, *weak_matches, best_match)
    wiki.link(backlink_source, orphan)
    return [
        (orphan, 1, best_match, 2),
        (orphan, 2, weak_matches[0], 1),
        (orphan, 3, weak_matches[1], 1),
    ]


@example
def article_islands(wiki):
    a, b, c, d, isolated = (wiki.page(title) for title in "ABCDE")
    redirect = wiki.page("Bridge", redirect=1)
    for source, target in [
        (b, a),
        (c, d),
        (isolated, isolated),
        (a, redirect),
        (redirect, c),
    ]:
        wiki.link(source, target)
    connected_rows = [
        (a, a, 2, True),
        (b, a, 2, True),
        (c, c, 2, False),
        (d, c, 2, False),
    ]
    return [*connected_rows, (isolated, isolated, 1, False)]


@example
def link_distance_from_main_page(wiki):
    main_page = wiki.page("Main_Page")
    one_hop = wiki.page("Near")
    two_hops = wiki.page("Far")
    unreachable = wiki.page("Hidden", categories=[ORPHANS])
    redirect = wiki.page("Alias", redirect=1)
    wiki.link(main_page, one_hop, redirect)
    wiki.link(one_hop, two_hops, main_page)
    wiki.link(redirect, unreachable)
    wiki.link(unreachable, main_page)
    return [
        (main_page, 0, False),
        (one_hop, 1, False),
        (two_hops, 2, False),
        (unreachable, None, True),
    ]


@example
def approx_most_linked_targets(wiki):
    hub = wiki.page("Hub", categories=[ORPHANS])
    wiki.add("linktarget", 1, MAIN, "Hub")
    wiki.add("linktarget", 2, TALK, "Hub")
    for target, link_count in {1: 2000, 2: 990, MISSING_ID: 9, 3: 1}.items():
        for source in range(link_count):
            wiki.add("pagelinks", source, MAIN, target)
    return [
        (1, MAIN, "Hub", hub, True, 2000),
        (2, TALK, "Hub", None, False, 990),
        (MISSING_ID, None, None, None, False, 9),
    ]


def add_redirect_events(wiki):
    """Add redirect edits (trusted editor, hidden editor, no matching rule) and a late duplicate."""
    wiki.trust("Ada")
    edits = []
    for title, user, minutes in [
        ("Pear", "Ada", 0),
        ("Red_oaks", None, 14),
        ("Plum", "Bo", 15),
    ]:
        page = wiki.page(title, redirect=1)
        rev_id = wiki.event(
            page, time=at(minutes=minutes), user=user, snippet="REDIRECT Red oak"
        )
        edits.append((get_last_event(wiki)[0], page, rev_id))
    wiki.event(page, user="Ada")
    wiki.event(page, kind="log", user="Ada", snippet="REDIRECT Red oak")
    wiki.add("recentchanges", *wiki.tables["recentchanges"][0])
    return edits


@example
def stream_redirect_triage(wiki):
    trusted_edit, plural_edit, _ = add_redirect_events(wiki)
    return [
        (*trusted_edit, "Pear", "Red oak", "Ada", "Autopatrol redirect"),
        (*plural_edit, "Red oaks", "Red oak", None, "Rule C"),
    ]


@example
def stream_redirect_load(wiki):
    add_redirect_events(wiki)
    return [(at(), 2, 1, 1, 0), (at(minutes=15), 1, 0, 0, 1)]


@example
def stream_case_cleanup(wiki):
    board = wiki.page(NOTICEBOARD, namespace=PROJECT)
    closed_case = f"{status_template('fail')}\n{DO_NOT_ARCHIVE_MARKER}"
    wiki.event(wiki.page(NOTICEBOARD), closed_case)
    wiki.event(board, f"{status_template('open')}\n{DO_NOT_ARCHIVE_MARKER}")
    rev_id = wiki.event(board, f"{closed_case}, {closed_case}", at(days=-2))
    wiki.add("recentchanges", *get_last_event(wiki))
    return [
        (
            get_last_event(wiki)[0],
            board,
            rev_id,
            2,
            f"{status_template('fail')}, {status_template('fail')}",
        )
    ]


@example
def stream_draft_fixes(wiki):
    unfixed, already_fixed, deleted = (
        wiki.page(title, namespace=DRAFT) for title in ("A_b", "B", "C")
    )
    wiki.event(already_fixed, WRAPPED_CATEGORY, at(hours=1))
    wiki.event(deleted, time=at(hours=1), kind="delete")
    rev_id, *_ = (
        wiki.event(page, "[[Category:A]]") for page in (unfixed, already_fixed, deleted)
    )
    return [(unfixed, "Draft:A_b", rev_id, WRAPPED_CATEGORY)]


@example
def stream_page_upserts(wiki):
    unchanged, edited, deleted = (wiki.page(title, "old") for title in "ABC")
    wiki.event(unchanged, kind="log")
    rev_id = wiki.event(edited, "newest", at(hours=2))
    wiki.event(edited, "late", at(hours=1))
    wiki.event(deleted, time=at(hours=2), kind="delete")
    wiki.event(deleted, "late", at(hours=1))
    return [
        (unchanged, MAIN, "A", wiki.latest[unchanged], "old", "snapshot"),
        (edited, MAIN, "B", rev_id, "newest", "feed"),
    ]


@example
def stream_daily_reminders(wiki):
    def build_daily_entries(note):
        return ", ".join(f'["2024-01-{day}", "{note}"]' for day in (15, 16, 17))

    page = wiki.subscribe(
        "Ada", f"[{OVERSIZED_JSON_VALUES}, {build_daily_entries('old')}]"
    )
    wiki.event(page, time=at(days=2), kind="delete")
    wiki.event(
        page,
        f"[{build_daily_entries('new')}, {OVERSIZED_JSON_VALUES}]",
        at(days=1, hours=12),
    )
    return [("Ada", january(15), 2, "old"), ("Ada", january(16), 1, "new")]


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    actual, expected = outcomes[name].result()
    assert actual == expected
