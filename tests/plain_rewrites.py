"""Slow pure-Python reference implementations used to verify the Spark regex text rewrites."""

import re

SPAN_STARTS = ("{{draft categories|", "{{draft cats|", "{{draftcat|")
LINK_START = "[[category:"
LINE_ENDS = "\n\r\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
CLOSED_STATUSES = ("reject", "resolve", "resolved", "fail", "failed", "close", "closed")


def _fold_case(tokens: list[str]) -> str:
    """Map each token to one character, lowercasing ASCII and replacing each span with a dot."""
    characters = ("." if len(token) > 1 else token for token in tokens)
    return "".join(c.lower() if c.isascii() else c for c in characters)


def _group_spans(tokens: list[str]) -> list[str]:
    text, grouped, pos = _fold_case(tokens), [], 0
    while pos < len(tokens):
        end = pos + 1
        for prefix in SPAN_STARTS:
            body, closing_delimiter, _ = text[pos + len(prefix) :].partition("}}")
            if (
                text.startswith(prefix, pos)
                and closing_delimiter
                and body
                and not set(body) & set("{}")
            ):
                end = pos + len(prefix) + len(body) + 2
        grouped.append("".join(tokens[pos:end]))
        pos = end
    return grouped


def _find_active_link_end(text: str, pos: int) -> int | None:
    if not text.startswith(LINK_START, pos):
        return None
    rest = text[pos + len(LINK_START) :]
    name, closing_delimiter, trailing_text = rest.partition("]]")
    is_exempt = (
        rest.startswith("draft") or "drafts]]" in re.split(f"[{LINE_ENDS}]", rest)[0]
    )
    if is_exempt or not closing_delimiter or not name or "]" in name:
        return None
    return len(text) - len(trailing_text.removeprefix("\n"))


def disable_categories(page_text: str) -> str:
    tokens = _group_spans(list(page_text))
    if _group_spans(tokens) != tokens:
        return page_text
    text, result, pos = _fold_case(tokens), [], 0
    while pos < len(tokens):
        end = pos
        while link_end := _find_active_link_end(text, end):
            end = link_end
        result += (
            ["{{Draft categories|\n", *tokens[pos:end], "}}\n"]
            if end > pos
            else [tokens[pos]]
        )
        pos = max(end, pos + 1)
    return "".join(result)


def release_holds(page_text: str) -> str:
    comment_tail = r"[^>\r]*-->"
    hold_pattern = rf"<!-- \[\[User:DoNotArchiveUntil{comment_tail}{{{{User:ClueBot III/\w+\|\d+}}}}<!--{comment_tail}"
    status_templates = tuple(
        "{{dr case status|" + status + "}}" for status in CLOSED_STATUSES
    )
    first_line, *lines = page_text.split("\n")
    result = previous = first_line
    for line in lines:
        hold_match = previous.lower().endswith(status_templates) and re.match(
            hold_pattern, line, re.IGNORECASE
        )
        previous = line[hold_match.end() :] if hold_match else "\n" + line
        result += previous
    return result
