"""Redirect target extraction and rules that match a title as a trivial variant of its target."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import eq

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from wikiops.functions.expressions import (
    WHITE_SPACE,
    ColumnOrName,
    Rewrite,
    case_when,
    let,
)
from wikiops.functions.titles import same_letters, to_stored_title

# ID of the triage tag that stores the beginning of a page's text.
SNIPPET_TAG = 9


def extract_triage_snippet(tags: ColumnOrName) -> Column:
    """Return the value of the first snippet tag in a page's triage tags."""
    return get(F.filter(tags, lambda tag: tag["tag_id"] == SNIPPET_TAG), 0)["tag_value"]


def snippet_target(snippet: ColumnOrName) -> Column:
    """Strip the first ``REDIRECT`` and the whitespace after it from a redirect's snippet."""
    return regexp_replace(snippet, rf"(?is)\A(.*?)REDIRECT[{WHITE_SPACE}]*+", "$1")


def markup_target(text: ColumnOrName) -> Column:
    """Return the target's stored title if `text` starts with ``#REDIRECT [[``, else null."""
    targets = regexp_extract_all(text, lit(r"(?i)\A#REDIRECT *+\[\[([^\]|#]*+)"), 1)
    return to_stored_title(get(targets, 0))


def unchanged(name: Column) -> Column:
    """Return `name` unchanged (the identity rewrite)."""
    return name


def affix_rewrite(prefix: str = "", suffix: str = "") -> Rewrite:
    """Return a rewrite that adds `prefix` and `suffix` to a name."""
    return lambda name: concat(lit(prefix), name, lit(suffix))


def literal_rewrite(old: str, new: str) -> Rewrite:
    """Return a rewrite that replaces every occurrence of the literal `old` with `new`."""
    return lambda name: replace(name, lit(old), lit(new))


def regex_rewrite(pattern: str, replacement: str) -> Rewrite:
    """Return a rewrite that replaces every match of `pattern`."""
    return lambda name: regexp_replace(name, pattern, replacement)


@dataclass(frozen=True)
class TitleRule:
    """A rule that rewrites the title and target separately, then matches them with `compare`."""

    label: str
    title: Rewrite = unchanged
    target: Rewrite = unchanged
    compare: Callable[[Column, Column], Column] = same_letters

    @classmethod
    def on_both(cls, label: str, rewrite: Rewrite) -> "TitleRule":
        """Create a rule that applies the same rewrite to the title and target."""
        return cls(label, title=rewrite, target=rewrite)

    def holds(self, title: Column, target: Column) -> Column:
        """Check whether `title` and `target` match under this rule."""
        return self.compare(self.title(title), self.target(target))


# Abbreviations mapped to their equivalent long forms.
ABBREVIATIONS = {
    "SC": "S.C.",
    "FC": "F.C.",
    "UK": "U.K.",
    "USA": "U.S.A.",
    "US": "U.S.",
    "&": "and",
}

# Rules for variants that need no manual review, in precedence order, with their audit log labels.
TITLE_RULES = (
    TitleRule(
        "Rule A", title=regex_rewrite(r"(?is) \(disambiguation\)(.*)", "$1"), compare=eq
    ),
    TitleRule("Rule B"),
    TitleRule("Rule C", target=affix_rewrite(suffix="s")),
    TitleRule("Rule C", target=affix_rewrite(suffix="es")),
    TitleRule.on_both(
        "Rule D", literal_rewrite("\N{MODIFIER LETTER TURNED COMMA}", "'")
    ),
    TitleRule(
        "Rule E", title=regex_rewrite(r"(?s)(?<!\w)(\w*+), (\w*+)(.*)", "$2 $1$3")
    ),
    TitleRule("Rule F", title=affix_rewrite(prefix="List of ")),
    TitleRule.on_both("Rule G", regex_rewrite("[ -]", "")),
    TitleRule.on_both("Rule H", regex_rewrite(r" vs?\.? ", "v.")),
    TitleRule.on_both("Rule I", regex_rewrite(r"\AThe ", "")),
    TitleRule.on_both("Rule J", regex_rewrite(r"[\x{2012}-\x{2015}]", "-")),
    *(
        TitleRule.on_both("K", literal_rewrite(short, long))
        for short, long in ABBREVIATIONS.items()
    ),
)


def first_matching_rule(
    title: Column, target: Column, rules: Sequence[TitleRule] = TITLE_RULES
) -> Column:
    """Return the label of the first matching rule, else null. Rules are never combined."""
    # Bind the title so Spark doesn't generate one method for all rules that is too large to compile.
    return let(
        title,
        lambda t: case_when((rule.holds(t, target), rule.label) for rule in rules),
    )
