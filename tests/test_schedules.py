"""Tests for parsing reminder schedules. Inputs are synthetic, many deliberately malformed."""

import json
import random
from datetime import date

from tests.results import apply_to_texts
from wikiops.functions.schedules import schedule_entries, schedule_length


def read(spark, *entries):
    [parsed] = apply_to_texts(spark, schedule_entries, ["[" + ", ".join(entries) + "]"])
    assert [entry["pos"] for entry in parsed] == list(range(len(entries)))
    return parsed


def test_reminder_is_second_element_unless_empty_string_zero_false_or_null(spark):
    cases = {
        '"call \\"Bo\\"\\n"': 'call "Bo"\n',
        '"\U0001d11e"': "\U0001d11e",
        '"0"': "0",
        '"false"': "false",
        '" "': " ",
        "7": "7",
        "0.5": "0.5",
        "true": "true",
        "[ ]": "[]",
        '{"b": 1, "a": ["é", null], "b": 2}': '{"b":1,"a":["é",null],"b":2}',
        **dict.fromkeys(['""', "0", "-0", "0.00", "0e5", "-0.0", "false", "null"]),
    }
    parsed = read(
        spark, *(f'["2024-01-15", {reminder}, "ignored"]' for reminder in cases)
    )
    assert [entry["reminder"] for entry in parsed] == list(cases.values())


def test_due_date_must_be_valid_and_in_strict_iso_format(spark):
    cases = {
        '"2024-02-29"': date(2024, 2, 29),
        '"0001-01-01"': date(1, 1, 1),
        '"1582-10-10"': date(1582, 10, 10),
        **dict.fromkeys(
            ['"2023-02-29"', '"0000-01-01"', '"2024-1-15"', '"2024-01-15\\n"']
        ),
        **dict.fromkeys(['" 2024-01-15"', '["2024-01-15"]', "20240115", "null"]),
    }
    parsed = read(spark, *(f'[{raw_date}, "x"]' for raw_date in cases))
    assert [entry["due_date"] for entry in parsed] == list(cases.values())


def test_non_array_entries_parse_as_null_without_affecting_valid_entries(spark):
    valid_entry = '["2024-01-15", "x"]'
    parsed = read(
        spark,
        json.dumps(valid_entry),
        '{"0": "2024-01-15", "1": "x"}',
        "null",
        "5",
        "[]",
        valid_entry,
    )
    actual = [(entry["due_date"], entry["reminder"]) for entry in parsed]
    assert actual == [(None, None)] * 5 + [(date(2024, 1, 15), "x")]


def strict_json_array_length(text):
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return len(value) if isinstance(value, list) else None


def test_validation_matches_strict_json_parser(spark):
    rng = random.Random(5)
    tokens = [
        *'[[[]]],,"" \n\\{}:1x\'',
        '"a"',
        '"seal"',
        '["seal"]',
        "[]",
        "null",
        "NaN",
        "01",
    ]
    tokens += ["/**/", "\N{ZERO WIDTH NO-BREAK SPACE}"]
    texts = [
        "",
        "[]",
        " [1] \r\n",
        "[1]]",
        "[1],[2]",
        '[1],["seal"]]',
        "[1,]",
        "['a']",
        '["\t"]',
    ]
    texts += [
        "[" + "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    texts += [text + "]" for text in texts]
    lengths = apply_to_texts(spark, schedule_length, texts)
    assert dict(zip(texts, lengths)) == {
        text: strict_json_array_length(text) for text in texts
    }
    assert sum(length is not None for length in lengths) > 200


def test_detects_syntax_errors_anywhere_in_nested_json(spark):
    valid_json = (
        '[["a,]", {"k": [1, {"l": null}], "m": {}}], -1.5e3, {"n": [[], true]}]'
    )
    texts = [
        valid_json[:offset] + insertion + valid_json[offset + num_removed :]
        for offset in range(len(valid_json))
        for insertion in ["", *'[]{},:" 0']
        for num_removed in (0, 1)
    ]
    lengths = apply_to_texts(spark, schedule_length, texts)
    assert dict(zip(texts, lengths)) == {
        text: strict_json_array_length(text) for text in texts
    }


def test_long_and_deeply_nested_values_are_preserved_verbatim(spark):
    reminders = [
        "9" * 5000,
        '[{"a":' * 5000 + "1" + "}]" * 5000,
        "1e400",
        "1e-400",
        "1.50",
    ]
    parsed = read(
        spark,
        *(f'["2024-01-15", {reminder}]' for reminder in reminders),
        *["[]"] * 20_000,
    )
    assert [entry["reminder"] for entry in parsed] == reminders + [None] * 20_000
