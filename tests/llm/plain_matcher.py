"""Reference contamination matcher: compare a text and a benchmark item at every offset (ASCII only)."""

import re
from itertools import groupby

from wikiops.llm.templates import (
    NUMBER_WORDS,
    OTHER_UNITS,
    SENTENCE_OPENERS,
    UNIT_NOUNS,
)

UNITS = {"$", "%", *OTHER_UNITS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)}


def classify_word(word: str, prev_kind: str | None) -> str | None:
    if word[0].isdigit() or word.lower() in NUMBER_WORDS:
        return "<number>"
    if len(word) == 1 and word.isupper() and prev_kind != "<number>":
        return "<name>"
    if word.lower() in UNITS:
        return "<unit>"
    return (
        "<name>" if word[0].isupper() and word.lower() not in SENTENCE_OPENERS else None
    )


def parse_parts(text: str, as_template: bool) -> list[tuple[str, list[str], list[int]]]:
    """Split the text into (word or placeholder, source words, token indices) tuples."""
    parts, kind, end = [], None, 0
    for index, token in enumerate(re.finditer(r"\d+(?:[.,]\d+)*|[A-Za-z]+|[$%]", text)):
        word = token[0]
        separator = text[end : token.start()]
        end = token.end()
        prev_kind = kind
        kind = classify_word(word, kind) if as_template else None
        joiners = ["/", ":"] if word[0].isdigit() else [" ", "-", "'"]
        if not (
            kind == prev_kind
            and kind in ("<name>", "<number>")
            and separator in joiners
        ):
            parts.append((kind or word.lower(), [], []))
        parts[-1][1].append(word.lower())
        parts[-1][2].append(index)
    return parts


def find_match_chains(item: list, text: list, gap: int) -> list[list[tuple[int, int]]]:
    runs = []
    for offset in range(-len(item), len(text)):
        pairs = [
            (i, i + offset) for i in range(len(item)) if 0 <= i + offset < len(text)
        ]
        for is_match, run in groupby(
            pairs, lambda pair: item[pair[0]][0] == text[pair[1]][0]
        ):
            if is_match and len(run := list(run)) >= min(8, len(item)):
                runs.append(run)
    chains = []
    for run in sorted(runs, key=lambda run: run[0][::-1]):
        chain_gaps = [
            ([start - end - 1 for start, end in zip(run[0], chain[-1])], chain)
            for chain in chains
        ]
        candidates = [
            (sum(gaps), gaps, chain)
            for gaps, chain in chain_gaps
            if 0 <= min(gaps) <= max(gaps) <= gap
        ]
        if candidates:
            min(candidates)[2].extend(run)
        else:
            chains.append(run)
    return chains


def slot_values_match(kind: str, left: list[str], right: list[str]) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if kind == "<name>":
        return shorter in (longer[: len(shorter)], longer[-len(shorter) :])
    if kind == "<unit>":
        return left[0].removesuffix("s") == right[0].removesuffix("s")
    return left == right


def is_consistent(slots: list[tuple]) -> bool:
    bindings = [slot for slot in slots if not slot[1] == slot[2] in (["a"], ["i"])]
    for kind, item_value, doc_value in bindings:
        first_doc_value = next(
            other[2] for other in bindings if other[:2] == (kind, item_value)
        )
        first_item_value = next(
            other[1] for other in bindings if other[::2] == (kind, doc_value)
        )
        if not slot_values_match(kind, first_doc_value, doc_value):
            return False
        if kind == "<name>" and not slot_values_match(
            kind, first_item_value, item_value
        ):
            return False
    return True


def count_leaked_tokens(item_text: str, document: str) -> int:
    """Count the item's tokens matched in the document; return 0 if below the leak threshold."""
    covered = set()
    for as_template in (False, True):
        item, text = parse_parts(item_text, as_template), parse_parts(
            document, as_template
        )
        for chain in find_match_chains(item, text, gap=8):
            slots = [
                (*item[i][:2], text[j][1]) for i, j in chain if item[i][0][0] == "<"
            ]
            has_enough_literals = len(chain) - len(slots) >= max(
                3, min(8, len(item)) / 2
            )
            if not as_template or has_enough_literals and is_consistent(slots):
                covered.update(
                    token_index for i, _ in chain for token_index in item[i][2]
                )
    return (
        len(covered)
        if len(covered) >= min(13, len(parse_parts(item_text, False)))
        else 0
    )
