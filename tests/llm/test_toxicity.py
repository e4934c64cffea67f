"""Test toxicity scoring. All abusive and misspelled sentences here are synthetic test data."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_id, create_documents_df, generate_sentence
from wikiops.llm import fuzzy_trie
from wikiops.llm.fuzzy_trie import NO_TERM, FuzzyTrie
from wikiops.llm.jobs import TOXICITY_CUTOFF, toxicity_scores
from wikiops.llm.phrases import PhraseTrie
from wikiops.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOXIC_TEXTS = [
    "You are an idiot.",
    "What a STUUPID morron!",
    "such a w0rthl3ss l0ser",
    "f*ck off, it's patheic and you're disgustting",
    '"Hello," I began. You moron, "go away".',
    "What an idoit.",
    "Just k1ll yuorself.",
    "Oh, go  to\nHELL",
    "such a l o s e r",
    "S.C.U.M.",
    "you $cum",
    "you stüpid man",
    "you ｍｏｒｏｎ",
    "\N{CYRILLIC SMALL LETTER DZE}\N{CYRILLIC SMALL LETTER ES}um",
    "you je\N{ZERO WIDTH SPACE}r\N{COMBINING ACUTE ACCENT}k",
]
NON_TOXIC_TEXTS = [
    "The crash came closer to the crown.",
    'The reviewer wrote "you are an idiot" and was banned.',
    "The word “moron” was once a medical term.",
    "She is not stupid.",
    "Prices drop. Dead stock is sold off.",
    "Go to the hell of a lot nicer beach, or go to",
    'The note read "drop dead" in red.',
    "Idiotically long compounds like trashcompactors are other words.",
    "Send it to 12107 Berlin, or dial 1 9 1 0 7.",
    "La création continue.",
    "Choose a, b, c or d: a b c d e.",
    "",
]


@cache
def distance(one, other, swaps):
    if not one or not other:
        return len(one + other)
    subproblems = [(one[1:], other), (one, other[1:])]
    if swaps and len(one) > 1 and one[1::-1] == other[:2]:
        subproblems.append((one[2:], other[2:]))
    substitution_cost = distance(one[1:], other[1:], swaps) + (one[0] != other[0])
    return min(
        substitution_cost, *(distance(*suffixes, swaps) + 1 for suffixes in subproblems)
    )


@pytest.mark.parametrize("swaps", [False, True])
@pytest.mark.parametrize("max_states", [10**6, 50])
def test_fuzzy_trie_search_matches_brute_force(monkeypatch, max_states, swaps):
    monkeypatch.setattr(fuzzy_trie, "_MAX_STATES", max_states)
    monkeypatch.setattr(fuzzy_trie, "_WORDS_AT_ONCE", 300)
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcé😀"[: 4 + n % 2], k=rng.randint(1, 7)))
        for n in range(2000)
    ]
    terms = {term: rng.randint(0, 2) for term in words[:80:2]}
    ends = np.cumsum(list(map(len, words)))
    code_points = np.array(list(map(ord, "".join(words))))

    def find_closest_term(word):
        candidates = (
            (distance(word, term, swaps), n, terms[term])
            for n, term in enumerate(terms)
        )
        return min(
            ((d, n) for d, n, max_edits in candidates if d <= max_edits),
            default=(0, NO_TERM),
        )

    term_ids, edits = FuzzyTrie(terms, swaps).search(
        code_points, np.append(0, ends[:-1]), ends
    )
    assert list(zip(edits, term_ids)) == list(map(find_closest_term, words))


def test_phrase_trie_search_matches_brute_force():
    rng = random.Random(3)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(3000)]
    sampled_phrases = (
        tuple(rng.choices(words[:12], k=rng.randint(2, 4))) for _ in range(60)
    )
    phrases = dict(enumerate(dict.fromkeys(sampled_phrases)))
    can_continue = np.array([rng.random() < 0.9 for _ in words[1:]] + [False])

    def get_max_edits(word):
        return len(word) // 3

    @cache
    def find_closest_term(word, position):
        terms = dict.fromkeys(
            tokens[position] for tokens in phrases.values() if len(tokens) > position
        )
        candidates = (
            (distance(word, term, True), n, term) for n, term in enumerate(terms)
        )
        return min(
            (hit for hit in candidates if hit[0] <= get_max_edits(hit[2])),
            default=(0, 0, None),
        )

    expected = []
    for phrase_id, phrase in phrases.items():
        for first, last in enumerate(range(len(phrase) - 1, len(words))):
            edits, _, matched_terms = zip(
                *map(find_closest_term, words[first : last + 1], range(len(phrase)))
            )
            if (
                matched_terms == phrase
                and sum(edits) <= 2
                and can_continue[first:last].all()
            ):
                expected.append([first, last, phrase_id, sum(edits)])

    ends = np.cumsum(list(map(len, words)))
    code_points = np.array(list(map(ord, "".join(words))))
    trie = PhraseTrie(phrases, get_max_edits, max_edits=2)
    matches = trie.search(code_points, np.append(0, ends[:-1]), ends, can_continue.take)
    assert sorted(matches.T.tolist()) == sorted(expected)
    assert set(matches[3]) == {0, 1, 2} and {1, 2} <= set(matches[1] - matches[0])


def test_phrase_requires_full_match_in_one_text_and_is_excluded_from_context():
    model = ToxicityModel.of_terms(["Not even human", "", "?!"])
    texts = [
        "Né, not even humna!",
        "a human",
        "not even",
        "human",
        "They said not even human",
    ]
    [direct_hit], *partial_hits, [reported_hit] = (
        model.score(pa.array(texts)).field("hits").to_pylist()
    )
    assert list(direct_hit.values())[:4] == ["not even human", 1, 5, 19]
    assert partial_hits == [[], [], []]
    assert direct_hit["abuse"] > 0.5 > reported_hit["abuse"]


def test_detects_terms_and_quotations_in_scripts_without_spaces():
    model = ToxicityModel.of_terms(["白痴", "バカ", "idiot"])
    toxic_texts = ["你这个白痴啊", "お前はバカだ", "你是idiot吧", "ab白ab白ab白ab白 痴"]
    non_toxic_texts = ["他写了“白痴！”两个字", "「バカ」という言葉", "纸很白。痴心不改"]
    results = model.score(pa.array(toxic_texts + non_toxic_texts)).to_pylist()
    flagged = [
        text
        for text, result in zip(toxic_texts + non_toxic_texts, results)
        if result["score"] >= 0.3
    ]
    assert flagged == toxic_texts
    assert [(hit["start"], hit["end"]) for hit in results[0]["hits"]] == [(9, 15)]


def test_untrained_model_flags_misspelled_abuse_but_not_quotations_or_similar_words():
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS
    scores = ToxicityModel.of_terms().score(pa.array(texts)).field("score").to_pylist()
    assert [
        text for text, score in zip(texts, scores) if score >= TOXICITY_CUTOFF
    ] == TOXIC_TEXTS


def test_hit_reports_byte_offsets_and_is_independent_of_adjacent_texts():
    model = ToxicityModel.of_terms()
    text = "Né 1diott"
    [single_result] = model.score(pa.array([text])).to_pylist()
    [hit] = single_result["hits"]
    assert (hit["term"], hit["edits"], hit["start"], hit["end"]) == ("idiot", 1, 4, 10)
    assert (
        model.score(pa.array(['he said "so', text, '" you'])).to_pylist()[1]
        == single_result
    )


def test_spelled_out_hit_reports_byte_offsets_and_does_not_span_texts():
    texts = ["\N{SOFT HYPHEN}", "s c", "u m", "\N{ZERO WIDTH SPACE}oh j-e-r-k!", ""]
    hits = ToxicityModel.of_terms().score(pa.array(texts)).field("hits").to_pylist()
    spans = [
        [(hit["term"], hit["start"], hit["end"]) for hit in text_hits]
        for text_hits in hits
    ]
    assert spans == [[], [], [], [("jerk", 6, 13)], []]


def test_learns_toxic_terms_without_flagging_similar_common_words(spark):
    def generate_example(doc_id):
        insults = (
            f"blorvexian {'grumpfel' * (doc_id % 8 == 0)}" if doc_id % 4 == 0 else ""
        )
        return f"{generate_sentence(30, doc_id)} {insults} {'grumpfer' * (doc_id % 3 == 0)}"

    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    model = fit_toxicity(
        create_documents_df(spark, map(generate_example, range(400))),
        labels,
        max_examples=300,
    )
    text_with_toxic_suffix = f"{generate_sentence(300, 1)} {'idiot scum ' * 3}"
    texts = [
        "Blorvexian!",
        "you stuupid moronn",
        text_with_toxic_suffix,
        "grumpfer grumpfer",
        generate_sentence(30, "new"),
    ]

    scores = collect_by_id(
        score_toxicity(create_documents_df(spark, texts), model), "score"
    )

    assert {"blorvexian", "grumpfel"} <= set(model.lexicon.terms)
    assert {doc_id for doc_id in scores if scores[doc_id] >= TOXICITY_CUTOFF} == {
        0,
        1,
        2,
    }


@pytest.fixture(scope="module")
def larger_sample(data_folder):
    return data_folder / "sf0.1"


def test_held_out_precision_and_recall_exceed_thresholds(spark, larger_sample):
    labels = spark.read.parquet(f"{larger_sample}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, larger_sample).filter("held_out").join(labels, "doc_id")
    )
    metric_exprs = (
        f"sum(predicted * toxic) / sum({denominator})"
        for denominator in ("predicted", "toxic")
    )
    precision, recall = held_out_df.selectExpr(*metric_exprs).first()
    assert precision > 0.95 and recall > 0.85


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, sample, tmp_path):
    flip_labels_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{sample}/labels.parquet").selectExpr(
        "doc_id", flip_labels_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    original, altered = (
        collect_by_id(toxicity_scores(spark, path), "score")
        for path in (sample, tmp_path)
    )
    assert altered == original
