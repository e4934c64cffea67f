"""URL filtering: allow or block pages by explicit rules, falling back to a trained model.

The model uses only structural URL features, so it generalizes from labelled hosts to unseen ones.
Everything here uses built-in Spark functions; no Python runs on the executors.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_json,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from wikiops.functions.expressions import let
from wikiops.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from wikiops.llm.hot_keys import look_up
from wikiops.scratch import MaterializedTable

ALLOW, BLOCK = "allow", "block"

# Words that indicate gambling, drug, pornography or ad sites when matched whole in a host name.
UNWANTED_HOST_WORDS = tuple(
    "ads adult bet bets casino escort payday pills poker porn spam viagra warez xxx".split()
)

# A suffix's statistics are broadcast if it occurs in at least one in this many labelled URLs.
MAX_BROADCAST_SUFFIXES = 1000

# Up to this many rules are compiled into a column expression. Larger sets are joined as a table.
MAX_COMPILED_RULES = 100

# A page is low quality if it has fewer words or a higher symbol-to-word ratio than these limits.
MIN_PAGE_WORDS, MAX_SYMBOLS_PER_WORD = 50, 0.1

# Markup to strip from a page: boilerplate elements, comments, tags and character references.
_MARKUP = (
    r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)"
    r"|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


def _count_chars_sql(text: str, characters: str) -> str:
    return f"(length({text}) - length(translate({text}, '{characters}', '')))"


def _digit_ratio_sql(text: str) -> str:
    return f"{_count_chars_sql(text, '0123456789')} / greatest(length({text}), 1)"


def _entropy_sql(text: str) -> str:
    frequency_lambda = (
        f"c -> (length({text}) - length(replace({text}, c))) / length({text})"
    )
    frequencies = f"transform(array_remove(array_distinct(split({text}, '')), ''), {frequency_lambda})"
    return f"aggregate({frequencies}, 0D, (bits, p) -> bits - p * log2(p))"


_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": _count_chars_sql("host", "."),
    "path_depth": _count_chars_sql("path", "/"),
    "host_hyphens": _count_chars_sql("host", "-"),
    "url_digits": _digit_ratio_sql("url"),
    "host_digits": _digit_ratio_sql("host"),
    "url_entropy": _entropy_sql("url"),
    "host_entropy": _entropy_sql("host"),
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "extension_length": r"length(regexp_extract(path, r'[.]([A-Za-z0-9]{1,8})\z'))",
    "suffix_length": "length(suffix)",
    "suffix_share": "coalesce(suffix_share, 0)",
    "suffix_blocked": "suffix_blocked",
}


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def label_by_content(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``blocked``: whether the text is low quality, or null for null HTML.

    A model trained on these labels predicts from the URL alone which pages are not worth fetching.
    """

    def is_low_quality(text: Column) -> Column:
        word_count = regexp_count(text, lit(r"\S++"))
        symbol_count = regexp_count(text, lit("[#*$%|!]"))
        return (word_count < MIN_PAGE_WORDS) | (
            symbol_count > MAX_SYMBOLS_PER_WORD * word_count
        )

    blocked = let(regexp_replace("html", _MARKUP, " "), is_low_quality)
    return pages.withColumn("blocked", blocked).drop("html")


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Return ``url`` and ``blocked`` (the host contains any of `words`) for `fit_url_model`.

    A model trained on these labels learns only the structural features of such hosts.
    """
    pattern = (
        f"(?<![a-z])({'|'.join(map(re.escape, words))})(?![a-z])" if words else "(?!)"
    )
    return pages.select("url", extract_host(col("url")).rlike(pattern).alias("blocked"))


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree URL classifier, with statistics for frequent and rare host suffixes."""

    trees: BoostedTrees
    frequent_suffixes: DataFrame
    rare_suffixes: DataFrame | None
    blocked_share: float


def fit_url_model(
    labelled: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Fit a model on all rows where both ``url`` and the boolean ``blocked`` are non-null."""
    examples = MaterializedTable(
        labelled.select("url", "blocked")
        .dropna()
        .select("blocked", *_parse_url(col("url"))),
        share=expr("coalesce(avg(int(blocked)), 0)"),
    )
    blocked_share = examples.measures["share"]
    is_frequent = f"urls * {MAX_BROADCAST_SUFFIXES} >= {examples.count}"
    # Smooth towards the global block rate with a pseudo-count of 20, so rare suffixes aren't extreme.
    suffix_stats = MaterializedTable(
        examples.rows.groupBy("suffix")
        .agg(count("*").alias("urls"), count_if("blocked").alias("blocked"))
        .selectExpr(
            "suffix",
            f"urls / {max(examples.count, 1)} AS suffix_share",
            f"(blocked + 20 * {blocked_share!r}D) / (urls + 20) AS suffix_blocked",
            f"{is_frequent} AS frequent",
        ),
        rare=count_if(~col("frequent")),
    )
    frequent_suffixes = suffix_stats.rows.filter("frequent").drop("frequent")
    rare_suffixes = None
    if suffix_stats.measures["rare"]:
        rare_suffixes = suffix_stats.rows.filter("NOT frequent").drop("frequent")
    features = _with_features(
        examples.rows, frequent_suffixes, rare_suffixes, blocked_share
    )
    trees = fit_trees(features, list(_FEATURES), col("blocked"), boosting)
    examples.discard()
    return UrlModel(trees, frequent_suffixes, rare_suffixes, blocked_share)


def url_features(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Return each row as the struct ``page``, with the components and features of its ``url``."""
    parsed = pages.select(struct("*").alias("page"), *_parse_url(col("url")))
    return _with_features(
        parsed, model.frequent_suffixes, model.rare_suffixes, model.blocked_share
    )


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | DataFrame,
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    `rules` is either a mapping from host and path, such as ``example.com/en/``, to `ALLOW` or
    `BLOCK`, or a DataFrame of any size with ``rule`` and ``verdict`` columns. A rule matches URLs
    on its host or any subdomain by path prefix. The longest matching rule applies; ties prefer the
    longer host, then `BLOCK`. If no rule matches, ``rule`` is null and the page is blocked if its
    probability exceeds `threshold`.

    A URL that is null or has no ``://`` gets an empty host and path, and falls back to the model.
    Each row is evaluated independently and in full. Existing columns with these names are replaced.
    """
    probability = model.trees.probability().alias("block_probability")
    scored = url_features(pages, model).select("page", "host", "path", probability)
    if isinstance(rules, Mapping) and len(rules) <= MAX_COMPILED_RULES:
        with_rule = scored.withColumn("fitting", _longest_matching_rule(rules))
    else:
        with_rule = _with_matching_rule(scored, pages, _save_rule_table(pages, rules))
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("fitting.verdict", model_verdict)
    classified = with_rule.withColumns(
        {"rule": col("fitting.rule"), "verdict": verdict}
    )
    added_columns = ("host", "path", "rule", "block_probability", "verdict")
    passthrough_columns = (
        name for name in pages.columns if name.lower() not in added_columns
    )
    return classified.select(
        *(col("page")[name].alias(name) for name in passthrough_columns), *added_columns
    )


def _parse_url(url: Column) -> list[Column]:
    return [
        coalesce(url, lit("")).alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        substring_index(extract_host(url), ".", -1).alias("suffix"),
    ]


def _with_features(
    parsed: DataFrame,
    frequent_suffixes: DataFrame,
    rare_suffixes: DataFrame | None,
    blocked_share: float,
) -> DataFrame:
    """Add the feature columns, using the global block rate for suffixes not seen in training.

    Frequent suffixes are broadcast, so their URLs are never shuffled.
    """
    enriched = parsed.join(broadcast(frequent_suffixes), "suffix", "left")
    if rare_suffixes is not None:
        unmatched = parsed.join(broadcast(frequent_suffixes), "suffix", "left_anti")
        enriched = enriched.filter(isnotnull("suffix_blocked")).unionByName(
            unmatched.join(rare_suffixes, "suffix", "left")
        )
    imputed = enriched.fillna({"suffix_blocked": blocked_share})
    return imputed.withColumns({name: expr(sql) for name, sql in _FEATURES.items()})


def _raise_invalid_rule(invalid_rules: object) -> None:
    raise ValueError(
        f"Rules map host/path to {ALLOW} or {BLOCK}, unlike {invalid_rules}"
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return a row's longest matching rule as a (``rule``, ``verdict``) struct, or null."""
    if invalid_rules := {
        rule for rule in rules if "/" not in rule or rules[rule] not in (ALLOW, BLOCK)
    }:
        _raise_invalid_rule(sorted(invalid_rules))
    match_exprs = []
    for rule in sorted(
        rules, key=lambda r: (len(r), r.index("/"), rules[r], r), reverse=True
    ):
        host, _, path = rule.partition("/")
        matches_host = concat(lit("."), "host").endswith(_ascii_lower(lit(f".{host}")))
        decision = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        match_exprs.append(
            when(matches_host & col("path").startswith(f"/{path}"), decision)
        )
    return coalesce(*match_exprs, lit(None).cast("struct<rule string, verdict string>"))


def _save_rule_table(
    pages: DataFrame, rules: Mapping[str, str] | DataFrame
) -> MaterializedTable:
    """Materialize and validate rules, adding ``domain``, ``prefix`` and a max ``depth`` metric."""
    if isinstance(rules, Mapping):
        entries = explode(
            from_json(lit(json.dumps(dict(rules))), "map<string, string>")
        )
        rules = pages.sparkSession.range(1).select(entries.alias("rule", "verdict"))
    is_valid = f"contains(rule, '/') AND verdict IN ('{ALLOW}', '{BLOCK}')"
    table = MaterializedTable(
        rules.select(
            "rule",
            "verdict",
            _ascii_lower(substring_index("rule", "/", 1)).alias("domain"),
            expr("substring(rule, instr(rule, '/')) AS prefix"),
        ),
        depth=expr(f"coalesce(max({_count_chars_sql('domain', '.')}), 0) + 1"),
        wrong=expr(f"min(if({is_valid}, NULL, concat_ws(': ', rule, verdict)))"),
    )
    if table.measures["wrong"] is not None:
        _raise_invalid_rule(table.measures["wrong"])
    return table


def _with_matching_rule(
    scored: DataFrame, pages: DataFrame, rules: MaterializedTable
) -> DataFrame:
    """Add the longest matching rule as ``fitting``, joining on domain and then on path prefix."""
    url_key = ["host", "path"]
    max_depth = rules.measures["depth"]
    host_suffixes = expr(
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    domains = explode(array_distinct(host_suffixes)).alias("domain")
    distinct_urls = MaterializedTable(
        pages.select(_parse_url(col("url"))).select(url_key).distinct()
    ).rows
    prefix_lengths = rules.rows.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )

    def join_rules(df: DataFrame, lookup: DataFrame, *join_keys: str) -> DataFrame:
        return look_up(df, lookup, rules.count, join_keys, struct(*url_key))

    domain_matches = join_rules(
        distinct_urls.select("*", domains), prefix_lengths, "domain"
    )
    prefixes = expr("explode(transform(lengths, n -> left(path, n))) AS prefix")
    longest_rule = expr(
        "max((length(rule) AS size, length(domain) AS host_size, verdict, rule))"
    )
    rule_matches = join_rules(
        domain_matches.select("*", prefixes), rules.rows, "domain", "prefix"
    )
    best_matches = MaterializedTable(
        rule_matches.groupBy(*url_key).agg(longest_rule.alias("fitting"))
    )
    salt_source = col("page").cast("string")
    return look_up(
        scored, best_matches.rows, best_matches.count, url_key, salt_source, "left"
    )
