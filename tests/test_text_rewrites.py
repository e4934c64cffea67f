"""Tests for text-rewriting column functions. Inputs are synthetic, many deliberately malformed."""

import random
import re
import time

import pytest
from pyspark.sql.functions import concat, lit, regexp_replace

from tests import plain_rewrites
from tests.awkward_wiki import (
    NOTICEBOARD_FRAGMENTS,
    DRAFT_FRAGMENTS,
    DO_NOT_ARCHIVE_MARKER,
    random_text,
)
from tests.results import apply_to_texts
from wikiops.functions.cases import board_cases, releasable_holds, release_holds
from wikiops.functions.category_links import (
    DISABLED_SPAN,
    disable_categories,
    linked_categories,
)
from wikiops.functions.spans import rewrite_outside
from wikiops.functions.templates import set_template_parameter, remove_template_calls

WRAPPER_PREFIX = "{{Draft categories|\n"
PAGE_NAME_TOKEN = "{{subst:FULLPAGENAME}}"
UNCHANGED = object()


def assert_rewrites(spark, column_fn, cases):
    expected = {
        text: text if result is UNCHANGED else result for text, result in cases.items()
    }
    assert dict(zip(cases, apply_to_texts(spark, column_fn, list(cases)))) == expected


def fix_name(text):
    return set_template_parameter(text, "name", PAGE_NAME_TOKEN)


@pytest.fixture(scope="module")
def random_drafts():
    rng = random.Random(7)
    fragments = [
        *DRAFT_FRAGMENTS,
        "DRAFTS]]",
        "draft\N{LATIN SMALL LETTER LONG S}]]",
        "[",
        "\U0001d11e",
    ]
    return [random_text(rng, fragments, 14) for _ in range(4000)]


def test_sets_only_the_first_name_parameter(spark):
    cases = {
        "{{box|name=Old}}": "{{box|name=" + PAGE_NAME_TOKEN + "}}",
        "{{box\n| NAME = Old\n| name = Two\n}}": "{{box\n| NAME = "
        + PAGE_NAME_TOKEN
        + "\n| name = Two\n}}",
        "{{box|name=Old stub}}": "{{box|name=" + PAGE_NAME_TOKEN + " stub}}",
        "{{box|name=Old|x=1}}": "{{box|name=" + PAGE_NAME_TOKEN + "}}",
        "{{box|name=}}": "{{box|name=" + PAGE_NAME_TOKEN + "}}",
        "|\xa0name\N{ZERO WIDTH NO-BREAK SPACE}=a\x85b\n": (
            "|\xa0name\N{ZERO WIDTH NO-BREAK SPACE}=" + PAGE_NAME_TOKEN + "\n"
        ),
        "|name= \n": "|name= \n" + PAGE_NAME_TOKEN,
        "|name= " + PAGE_NAME_TOKEN + " |name=Two": UNCHANGED,
        "{{box|title=Old|names=x}}": UNCHANGED,
        "": UNCHANGED,
        None: UNCHANGED,
    }
    assert_rewrites(spark, fix_name, cases)
    assert_rewrites(spark, lambda text: fix_name(fix_name(text)), cases)


def test_parameter_and_value_are_treated_as_literals(spark):
    cases = {"|axb=1 |a.b=2": "|axb=1 |a.b=1$1\\"}
    assert_rewrites(
        spark, lambda text: set_template_parameter(text, "a.b", "1$1\\"), cases
    )


def test_consecutive_active_category_links_are_wrapped(spark):
    a = "[[Category:A]]"
    b = "[[Category:B]]"
    wrapped = "{{Draftcat|[[Category:A]] $& \\1}}"
    cases = {
        f"{a}\n{b}\n": f"{WRAPPER_PREFIX}{a}\n{b}\n}}}}\n",
        "[[category:A]]": WRAPPER_PREFIX + "[[category:A]]}}\n",
        f"{wrapped}\n{b}": f"{wrapped}\n{WRAPPER_PREFIX}{b}}}}}\n",
        f"{a}\n\n{b}": f"{WRAPPER_PREFIX}{a}\n}}}}\n\n{WRAPPER_PREFIX}{b}}}}}\n",
        f"[[Category:Old drafts]]{a}": f"[[Category:Old drafts]]{WRAPPER_PREFIX}{a}}}}}\n",
        f"\x01{a}\x02": f"\x01{WRAPPER_PREFIX}{a}}}}}\n\x02",
        f"{a} [[Category:Old drafts]]": UNCHANGED,
        a + "{{Draft cats|\n}}[[My drafts]]": UNCHANGED,
        "{{Draftcat|x" + wrapped + "}}" + b: UNCHANGED,
        "[[Category:Drafting]]": UNCHANGED,
        "[[:Category:A]] [[Category:]] [[Category:A]": UNCHANGED,
        "": UNCHANGED,
        None: UNCHANGED,
    }
    assert_rewrites(spark, disable_categories, cases)


def test_disable_categories_matches_reference_implementation(spark, random_drafts):
    expected = {text: plain_rewrites.disable_categories(text) for text in random_drafts}
    assert_rewrites(spark, disable_categories, expected)


def test_masking_and_restoring_spans_is_an_exact_round_trip(spark, random_drafts):
    def add_prefix(text):
        return rewrite_outside(
            text, r"\{[^{}]*\}!", lambda masked: concat(lit(">"), masked)
        )

    assert_rewrites(
        spark,
        add_prefix,
        {text + "{$1\\}!": ">" + text + "{$1\\}!" for text in random_drafts},
    )


def test_rewrite_that_would_drop_a_protected_span_is_skipped(spark):
    def remove_parenthesized_text(text):
        return rewrite_outside(
            text, DISABLED_SPAN, lambda masked: regexp_replace(masked, r"\(.*\)", "")
        )

    cases = {"({{Draftcat|x}})": UNCHANGED, "(a){{Draftcat|x}}": "{{Draftcat|x}}"}
    assert_rewrites(spark, remove_parenthesized_text, cases)


def test_large_pages_are_rewritten_in_linear_time_without_stack_overflow(spark):
    link, repeats = "[[Category:Some topic]]", 60_000
    cases = {
        link * repeats: WRAPPER_PREFIX + link * repeats + "}}\n",
        f"{link} " * repeats: f"{WRAPPER_PREFIX}{link}}}}}\n " * repeats,
        link * repeats + "drafts]]": UNCHANGED,
        "[[Category:" * repeats: UNCHANGED,
        "[[Category:draft" * repeats + "]]": UNCHANGED,
        "{{Draftcat|x}}" * repeats
        + link: "{{Draftcat|x}}" * repeats
        + WRAPPER_PREFIX
        + link
        + "}}\n",
    }
    start_time = time.monotonic()
    assert_rewrites(spark, disable_categories, cases)
    assert time.monotonic() - start_time < 60


def test_only_rendered_links_categorize_a_page(spark):
    cases = {
        "[[category: big  cats |key]][[Category:Big_cats]]": ["Big_cats"],
        "<!-- [[Category:A]] --><nowiki>[[Category:B]]</nowiki>[[Category:C]]": ["C"],
        "{{Draft cats|[[Category:A]]}} [[:Category:B]] [[Category: ]] <!-- [[Category:C]]": [],
        None: None,
    }
    assert_rewrites(spark, linked_categories, cases)


def test_holds_are_released_only_directly_after_a_closing_status(spark):
    def format_status(status):
        return "{{DR case status|" + status + "}}"

    cases = {
        f"{format_status('resolved')}\n{DO_NOT_ARCHIVE_MARKER}": format_status(
            "resolved"
        ),
        f"{format_status('CLOSE')}\n{DO_NOT_ARCHIVE_MARKER} said\n": f"{format_status('CLOSE')} said\n",
        f"{format_status('fail')}\n{DO_NOT_ARCHIVE_MARKER}\n{DO_NOT_ARCHIVE_MARKER}": f"{format_status('fail')}\n{DO_NOT_ARCHIVE_MARKER}",
        f"{format_status('open')}\n{DO_NOT_ARCHIVE_MARKER}": UNCHANGED,
        f"{format_status('rejected')}\n{DO_NOT_ARCHIVE_MARKER}": UNCHANGED,
        f"{format_status('failed')}\n\n{DO_NOT_ARCHIVE_MARKER}": UNCHANGED,
        f"{format_status('failed')}\r\n{DO_NOT_ARCHIVE_MARKER}": UNCHANGED,
        format_status("failed")
        + "\n"
        + DO_NOT_ARCHIVE_MARKER.replace(" y ", "\r"): UNCHANGED,
        format_status("failed")
        + "\n"
        + DO_NOT_ARCHIVE_MARKER.replace("17", "soon"): UNCHANGED,
    }
    assert_rewrites(spark, release_holds, cases)
    assert_rewrites(
        spark,
        releasable_holds,
        {text: int(new_text is not UNCHANGED) for text, new_text in cases.items()},
    )


def test_release_holds_matches_reference_implementation(spark):
    rng = random.Random(3)
    noticeboards = [random_text(rng, NOTICEBOARD_FRAGMENTS, 8) for _ in range(1000)]
    assert_rewrites(
        spark,
        release_holds,
        {text: plain_rewrites.release_holds(text) for text in noticeboards},
    )


def test_duplicate_headings_keep_only_the_first_case(spark):
    noticeboard = (
        f"== B ==\n{{{{DR case status|open}}}} note\n{DO_NOT_ARCHIVE_MARKER}\n"
        "== A ==\n{{dr case status|Closed}}\n"
        "== B ==\n{{DR case status|closed}}\n"
        " == C ==\n{{DR case status|open}}"
    )
    [cases] = apply_to_texts(spark, board_cases, [noticeboard])
    actual = [(case["heading"], case["status"], case["held"]) for case in cases]
    assert actual == [("A", "Closed", False), ("B", "open", True)]


def test_nested_call_removal_matches_stack_based_reference(spark):
    def remove_calls_with_stack(text):
        output_tokens, open_calls = [], []
        for token in re.findall(r"\{\{(?:w\|)?|\}\}|.", text):
            output_tokens.append(token)
            if token.startswith("{{"):
                open_calls.append(len(output_tokens) - 1)
            elif (
                token == "}}"
                and open_calls
                and output_tokens[start := open_calls.pop()] == "{{w|"
            ):
                del output_tokens[start:]
        return "".join(output_tokens)

    rng = random.Random(6)
    texts = [
        random_text(rng, ["{{w|", "{{x", "}}", "}}", "a", "b{c"], 14)
        for _ in range(3000)
    ]
    assert apply_to_texts(
        spark, lambda text: remove_template_calls(text, ["w"]), texts
    ) == [*map(remove_calls_with_stack, texts)]


def test_nested_calls_are_removed_from_a_long_page_in_linear_time(spark):
    filler = "{{x}} some words " * 60_000
    texts = ["{{w|{{x}}}}" + filler, "{{w|{{x}}}} kept" * 60_000]
    start_time = time.perf_counter()
    actual = apply_to_texts(
        spark, lambda text: remove_template_calls(text, ["w"]), texts
    )
    assert (
        actual == [filler, " kept" * 60_000] and time.perf_counter() - start_time < 15
    )
