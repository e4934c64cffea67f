"""Strict JSON array parsing with no limit on value size or nesting depth.

Spark's JSON functions reject the whole input if one number is very long or one value is deeply
nested, and they reformat numbers. This module instead splits the input into *segments*, each from
one bracket to the next, and uses their depths to determine which commas delimit the elements.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    from_json,
    get,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from wikiops.functions.expressions import let

# JSON token patterns.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\[u][0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = rf"(?:{_STRING}|{_NUMBER}|true|false|null)(?={_WHITESPACE}[\]}}:,])"
_ARRAY_OF_TOKENS = (
    rf"\A{_WHITESPACE}\[(?:{_WHITESPACE}(?:[\[\]{{}}:,]|{_SCALAR}))*+{_WHITESPACE}\z"
)
_SEGMENT = rf'[\[\]{{}}](?:{_STRING}|[^"\[\]{{}}]++)*+'

# In a normalized segment, a quote replaces each string and a hash sign replaces each nested value.
_VALUE = r'(?:["#]|[-+.0-9a-zE]++)'
_MEMBER = f'":{_VALUE}'
_FLAT_ARRAY = rf"\[(?:{_VALUE}(?:,{_VALUE})*+)?+\]"
_FLAT_OBJECT = rf"\{{(?:{_MEMBER}(?:,{_MEMBER})*+)?+\}}"
_VALID_STRUCTURE = rf"\A#(?:{_FLAT_ARRAY}|{_FLAT_OBJECT})++\z"

# Delimiters that replace commas at depths 1 and 2. Valid JSON never contains these characters.
_BETWEEN_ELEMENTS, _BETWEEN_ITEMS = "\x01", "\x02"


def parse_nested_arrays(text: Column) -> Column:
    """Parse a JSON array into arrays of compact JSON items; non-array elements become null.

    Returns null unless `text` is a single, strictly valid array. Values are preserved verbatim.
    """
    compact = regexp_replace(text, rf"({_STRING})|[ \t\r\n]++", "$1")
    segments = let(regexp_extract_all(compact, lit(_SEGMENT), 0), _with_depths)
    parsed = let(
        segments, lambda segs: when(_is_well_formed(segs), _split_elements(segs))
    )
    return when(text.rlike(_ARRAY_OF_TOKENS), parsed)


def parse_json_string(item: Column) -> Column:
    """Decode a JSON string literal, or return null if `item` is not a string."""
    options = {"maxStringLen": str(2**31 - 1)}
    parsed = from_json(concat(lit("["), item, lit("]")), "array<string>", options)
    return when(item.startswith('"'), get(parsed, 0))


def _starts_with_open_bracket(segment: Column) -> Column:
    return segment["text"].startswith("[") | segment["text"].startswith("{")


def _with_depths(texts: Column) -> Column:
    """Add nesting depths. The n-th opening bracket, at index i, follows i - n closing brackets."""
    indexed = transform(texts, lambda text, i: struct(i.alias("i"), text.alias("text")))
    opening = F.filter(indexed, _starts_with_open_bracket)
    closing = F.filter(indexed, lambda s: ~_starts_with_open_bracket(s))
    return sort_array(
        concat(
            transform(opening, lambda s, n: s.withField("depth", 2 * n - s["i"] + 1)),
            transform(closing, lambda s, n: s.withField("depth", s["i"] - 2 * n - 1)),
        )
    )


def _is_well_formed(segments: Column) -> Column:
    """Validate the structure with one regex, sorting by depth to flatten arrays and objects."""

    def normalize_segment(segment: Column) -> Column:
        next_segment = get(segments, segment["i"] + 1)
        start = when(
            _starts_with_open_bracket(segment), left(segment["text"], lit(1))
        ).otherwise("#")
        body = regexp_replace(substr(segment["text"], lit(2)), _STRING, '"')
        end = when(
            ~_starts_with_open_bracket(next_segment), left(next_segment["text"], lit(1))
        ).otherwise("")
        return struct(
            segment["depth"], segment["i"], concat(start, body, end).alias("text")
        )

    flattened = sort_array(transform(segments, normalize_segment))["text"]
    return array_join(flattened, "").rlike(_VALID_STRUCTURE)


def _split_elements(segments: Column) -> Column:
    def replace_commas(segment: Column) -> Column:
        delimiter = get(lit([",", _BETWEEN_ELEMENTS, _BETWEEN_ITEMS]), segment["depth"])
        comma_pattern = lit(rf'\G((?:{_STRING}|[^",]++)*+),')
        replacement = concat(lit("$1"), coalesce(delimiter, lit(",")))
        return regexp_replace(segment["text"], comma_pattern, replacement)

    def split_array(text: Column, delimiter: str) -> Column:
        return array_remove(
            split(regexp_replace(text, r"\A\[|\]\z", ""), delimiter), ""
        )

    elements = split_array(
        array_join(transform(segments, replace_commas), ""), _BETWEEN_ELEMENTS
    )
    return transform(
        elements, lambda e: when(e.startswith("["), split_array(e, _BETWEEN_ITEMS))
    )
