from collections import Counter
from math import log
from random import Random

import numpy as np
import pytest

from deckstrata.llm import wand
from deckstrata.llm.decontamination import drop_contaminated, detect_leaks
from deckstrata.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_operators
from tests.support.tables import make_df

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    ("both", generate_text(1, 30), generate_text(2, 20)),
    ("choice", generate_text(3, 15), "B"),
    ("long", generate_text(4, 400), None),
    ("brief", generate_text(5, 4), generate_text(6, 2)),
    ("tiny", "yes", "no"),
    (None, None, None),
]


def items(*rows):
    return make_df("item_id string, question string, answer string", *rows)


def collect_leaks(texts, rows=BENCHMARK_ITEMS, **options):
    results = detect_leaks(make_docs_df(texts), items(*rows), **options).collect()
    return [row.leaks for row in sorted(results, key=lambda row: row.document.doc_id)]


@pytest.mark.parametrize("threshold", [0.5, 2.0, 4.0])
def test_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(wand, "LANES_PER_STEP", 500)
    rng = np.random.default_rng(1)
    frequency = 0.8 / np.arange(1, 81) ** 0.7
    impacts = rng.random((100, 80)) * (rng.random((100, 80)) < frequency)
    query_mask = rng.random((300, 90)) < 0.3
    (entries, terms), (queries, query_terms) = impacts.nonzero(), query_mask.nonzero()
    index = BlockMaxIndex.build(terms, entries, impacts[entries, terms])
    batches = index.search(
        np.tile(queries, 2), index.term_numbers(np.tile(query_terms, 2)), threshold
    )

    scores = query_mask[:, :80] @ impacts.T
    expected = {pair: scores[pair] for pair in zip(*(scores >= threshold).nonzero())}
    actual = [
        ((query, entry), score)
        for hits in batches
        for query, entry, score in zip(*hits)
    ]
    assert len(actual) == len(expected) > 0 and dict(actual) == pytest.approx(expected)


@pytest.mark.parametrize("shard_words", [1_000_000, 50])
def test_detects_leaks_by_phrase_overlap(shard_words):
    (_, question, answer), choice_question, long_question = (
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[1][1],
        BENCHMARK_ITEMS[2][1],
    )
    cases = {
        f"{question}? {answer}.".upper(): [("both", 1.0, 1.0)],
        f"{generate_text(7, 500)} {question}": [("both", 1.0, 0.0)],
        f"{answer} {generate_text(7, 500)}": [("both", 0.0, 1.0)],
        f"{choice_question} (b) {question}": [("both", 1.0, 0.0), ("choice", 1.0, 1.0)],
        " ".join(long_question.split()[:300]): [("long", 0.75, None)],
        " ".join(long_question.split()[111:161]): [("long", 0.125, None)],
        f"{BENCHMARK_ITEMS[3][1]}\n{BENCHMARK_ITEMS[3][2]}": [("brief", 1.0, 1.0)],
        " ".join(Random(1).sample(question.split(), 30)): [],
        " ".join(long_question.split()[:40]): [],
        f"{BENCHMARK_ITEMS[3][1]} b yes no": [],
    }
    for expected, leaks in zip(
        cases.values(), collect_leaks(list(cases), shard_words=shard_words)
    ):
        assert [(leak.item_id, *leak[2:]) for leak in leaks] == expected


def test_detects_item_at_any_offset_with_one_word_replaced():
    texts = [
        f"{generate_text(7, n)} {replace_random_words(BENCHMARK_ITEMS[0][1], 1, n)} {generate_text(8, n % 3)}"
        for n in range(200)
    ]
    assert [[leak.item_id for leak in leaks] for leaks in collect_leaks(texts)] == [
        ["both"]
    ] * 200


def test_scores_are_bm25_normalized_by_item_self_score():
    questions = ["a a b c d e f g h i", "a b c x y z", "a q r s t"]
    term_counts = Counter(questions[0].split())

    def bm25_weight(term):
        doc_frequency = sum(term in question.split() for question in questions)
        saturation = (
            term_counts[term] * 2.2 / (term_counts[term] + 1.2 * (0.25 + 0.75 * 10 / 7))
        )
        return log(1 + (3 - doc_frequency + 0.5) / (doc_frequency + 0.5)) * saturation

    ((leak,),) = collect_leaks(
        ["a a b c d e f g"], [(str(n), q, None) for n, q in enumerate(questions)]
    )
    expected = sum(map(bm25_weight, "abcdefg")) / sum(map(bm25_weight, term_counts))
    assert leak.score == pytest.approx(expected, abs=1e-6)


def test_drop_contaminated_handles_edge_case_rows_without_shuffle():
    question = BENCHMARK_ITEMS[0][1]
    long_text = generate_text(9, 200_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (3, "clean"),
        (None, "clean"),
        (4, long_text),
    ]
    contaminated_rows = [
        (3, question),
        (None, question),
        (5, f"{long_text} {question}"),
    ]
    docs_df = with_conflicting_columns(documents(clean_rows + contaminated_rows))
    result_df = drop_contaminated(docs_df, items(*BENCHMARK_ITEMS, *BENCHMARK_ITEMS))
    assert result_df.dtypes == docs_df.dtypes and "Exchange" not in get_plan_operators(
        result_df
    )
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_benchmark_or_corpus():
    assert collect_leaks([BENCHMARK_ITEMS[0][1]], rows=[]) == [[]]
    assert collect_leaks([]) == []
