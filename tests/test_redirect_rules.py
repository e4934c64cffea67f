from pyspark.sql.functions import lit

from tests.results import apply_to_texts, rows
from wikiops.functions.name_lists import TRUSTED_LIST_MARKERS, listed_names
from wikiops.functions.redirects import (
    TitleRule,
    markup_target,
    snippet_target,
    literal_rewrite,
)
from wikiops.operators.redirects import classify_redirects

# (title, target, expected matching rule)
CASES = [
    ("Mercury (disambiguation)", "Mercury", "Rule A"),
    ("Venus (Disambiguation) 2", "Venus 2", "Rule A"),
    ("X (disambiguation) (disambiguation)", "X (disambiguation)", "Rule A"),
    ("Same", "Same", "Rule A"),
    ("CAFE", "Café", "Rule B"),
    ("Strasse Lodz aero", "Straße Łódź ærø", "Rule B"),
    ("It's", "It\N{RIGHT SINGLE QUOTATION MARK}s", "Rule B"),
    ("cats", "Cat", "Rule C"),
    ("boxes", "box", "Rule C"),
    ("Hawai'i", "Hawai\N{MODIFIER LETTER TURNED COMMA}i", "Rule D"),
    ("Smith, John II", "John Smith II", "Rule E"),
    ("a, b, c", "b a, c", "Rule E"),
    ("Zoë, Ann", "ZoëAnn ", "Rule E"),
    ("Rivers", "List of rivers", "Rule F"),
    ("Ice-cream", "Ice cream", "Rule G"),
    ("Cat vs Dog", "Cat v. Dog", "Rule H"),
    ("The Hague", "Hague", "Rule I"),
    ("North-South", "North\N{EN DASH}South", "Rule J"),
    ("Porto SC", "Porto S.C.", "K"),
    ("Porto F.C.", "Porto FC", "K"),
    ("UK rail", "U.K. rail", "K"),
    ("Salt & pepper", "Salt and pepper", "K"),
    ("USA rail", "U.S.A. rail", "K"),
    ("US rail", "U.S. rail", "K"),
    ("mercury (disambiguation)", "Mercury", None),
    ("cat", "cats", None),
    ("The cats", "cat", None),
    ("the Hague", "Hague", None),
    ("List of lakes", "Lakes", None),
    ("UK & US", "U.K. and U.S.", None),
    ("Apple", "", None),
    ("Apple", None, None),
]


def test_classify_redirects_assigns_first_matching_rule(spark):
    pairs_df = spark.createDataFrame(
        [case[:2] for case in CASES], "title string, target string"
    )
    assert set(rows(classify_redirects(pairs_df))) == set(CASES)


def test_classify_redirects_accepts_custom_rules(spark):
    pairs_df = spark.range(1).select(
        lit("Colour").alias("title"), lit("color").alias("target")
    )
    rule = TitleRule.on_both("Spelling", literal_rewrite("our", "or"))
    assert rows(classify_redirects(pairs_df, [rule]), "rule") == [("Spelling",)]
    assert rows(classify_redirects(pairs_df, []), "rule") == [(None,)]


def test_snippet_target_strips_only_first_redirect_keyword(spark):
    snippets = [
        "REDIRECT URL redirect",
        "#redirect \xa0A_b",
        "REDIRECT\x85x",
        "Plain",
        "",
        None,
    ]
    targets = ["URL redirect", "#A_b", "\x85x", "Plain", "", None]
    assert apply_to_texts(spark, snippet_target, snippets) == targets


def test_markup_target_matches_only_at_start_of_text(spark):
    texts = [
        "#REDIRECT [[A b#c]]",
        "#redirect[[A|b]]",
        "#REDIRECT  [[A",
        " #REDIRECT [[A]]",
        None,
    ]
    assert apply_to_texts(spark, markup_target, texts) == ["A_b", "A", "A", None, None]


def test_listed_names_parses_lines_between_markers(spark):
    (start, end), (old_start, old_end) = TRUSTED_LIST_MARKERS
    body = "\n* {{user2|Ada}}\nBo\n\n* {{user2|Cy}} (trial)\n* {{user2|Di\n"
    names = ["Ada", "Bo", "", "Cy (trial)", "* {{user2|Di"]
    cases = {
        f"\U0001d11e{start}{body}{end}": names,
        f"{old_start}{body}{old_end}": names,
        f"{start}\r\nAda\r\n{end}": ["", "Ada\r"],
        f"{start}\n\n{end}": [""],
        f"{start}\n{end}": None,
        f"{end}{start}{body}{end}": None,
        f"{old_start}{body}{old_end}{start}": None,
        body: None,
        None: None,
    }
    assert apply_to_texts(spark, listed_names, list(cases)) == list(cases.values())
