import random
import re
from collections import Counter

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    edge_case_rows,
    generate_sentence,
)
from wikiops.llm.jobs import quality_verdicts
from wikiops.llm.quality_rules import (
    BOILERPLATE_PHRASES,
    LOUD_MARKS,
    MENU_SEPARATORS,
    NAVIGATION_PHRASES,
    SENTENCE_END,
    QualityRules,
    clean_documents,
    judge_quality,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINE_FAILURE_COLUMNS = (
    "n_punctuation_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference(spark, sample_texts):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "é ",
        "\n",
        "\r",
        "\v",
        "\xa0",
        "\x1c",
        "#",
        "<b>",
        "\0",
        "z" * 40 + " ",
    ]
    noisy_texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 12)], k=n % 90))
        for n in range(400)
    ]
    texts = [
        *sample_texts.values(),
        *noisy_texts,
        *(text for _, text in edge_case_rows()),
    ]
    expected = {
        doc_id: reference_base_metrics(text or "") for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(judge_quality(create_documents_df(spark, texts)), *BASE_COLUMNS)
        == expected
    )


def test_failed_lines_are_removed_and_counted_per_rule(spark):
    body = f"{generate_sentence(80, 1)}\n\n{generate_sentence(80, 2)} and so"
    page = (
        f"Skip to content\nHome | News | About us.\nA heading\n{body}\n"
        "BUY!! NOW!!\nCopyright 2020 Example. All rights reserved."
    )
    actual = collect_by_id(
        judge_quality(create_documents_df(spark, [page])),
        "kept",
        "clean_text",
        *LINE_FAILURE_COLUMNS,
    )
    assert actual == {0: (True, body, 2, 2, 1)}


def test_keeps_long_line_containing_boilerplate_phrase(spark):
    text = generate_sentence(30, 1) + " The court struck down the privacy policy."
    assert collect_by_id(
        clean_documents(create_documents_df(spark, [text])), "text"
    ) == {0: text}


def test_rejects_document_exceeding_max_loss_percent(spark):
    body = " ".join(f"w{n:02}" for n in range(23)) + "."
    docs = create_documents_df(spark, [f"{body}\n{'x' * 30}", f"{body}\n{'x' * 31}"])
    verdicts = collect_by_id(judge_quality(docs), "base_failed", "kept")
    assert verdicts == {0: (False, True), 1: (False, False)}
    assert collect_by_id(clean_documents(docs), "text") == {0: body}
    assert clean_documents(docs, QualityRules(max_loss_percent=50)).count() == 2


def test_verdicts_agree_with_sample_labels(spark, sample):
    labels = spark.read.parquet(str(sample / "labels.parquet"))
    labeled_df = (
        quality_verdicts(spark, sample).filter("NOT base_failed").join(labels, "doc_id")
    )
    assert labeled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def fails_line_rules(line):
    words = WORD_PATTERN.findall(line)
    n_separators = sum(word in MENU_SEPARATORS for word in words)
    phrase_pattern = f"{NAVIGATION_PHRASES}|{BOILERPLATE_PHRASES}"
    return bool(words) and bool(
        n_separators >= 2
        and len(words) - n_separators <= 4 * (n_separators + 1)
        or len(words) <= 20
        and re.search(phrase_pattern, line, re.IGNORECASE | re.ASCII)
        or not re.search(SENTENCE_END, line, re.ASCII)
        or sum(map(line.count, LOUD_MARKS)) > len(words)
    )


def test_verdicts_and_clean_text_match_reference(spark, sample_texts):
    rng = random.Random(2)
    lines = [
        "Read more",
        "A | B > C.",
        "Wow!!! Yes.",
        "© Us.",
        "A title",
        "",
        "他说。",
        "(So.) no",
    ]
    pages = [
        [*rng.choices(lines, k=n % 30), generate_sentence(n % 40 + 1, n)]
        for n in range(300)
    ]
    texts = [*sample_texts.values(), *map("\n".join, pages)]

    def compute_expected(text):
        clean_text = "\n".join(
            line for line in text.split("\n") if not fails_line_rules(line)
        )
        (_, chars_before, *_, failed), (_, chars_after, *_) = reference_base_metrics(
            text
        ), reference_base_metrics(clean_text)
        return (
            not failed and 100 * (chars_before - chars_after) <= 30 * chars_before,
            clean_text,
        )

    actual = collect_by_id(
        judge_quality(create_documents_df(spark, texts)), "kept", "clean_text"
    )
    assert actual == dict(enumerate(map(compute_expected, texts)))
