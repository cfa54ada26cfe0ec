import re
from itertools import combinations
from statistics import mean, stdev

import numpy as np
import pytest

from deckstrata.llm.near_dedup import (
    BlockSize,
    drop_near_duplicates,
    find_near_duplicates,
)
from deckstrata.llm.odd_sketch import (
    SKETCH_BITS,
    Similarity,
    sketch_distances,
    sketch_matrix,
)
from deckstrata.llm.tiles import TILE_COLUMNS, assign_tiles
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    return {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, 1))} - {()}


def cluster_by_brute_force(texts):
    sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_overlapping_texts():
    """Generate texts with several near-duplicate patterns.

    Includes variants of a base text that is itself omitted, second-order variants of some of them,
    a chain of sliding windows, texts with a shared prefix, and a few exact duplicates.
    """
    variants = [
        replace_random_words(generate_text(1, 150), 1 + seed % 7, seed)
        for seed in range(120)
    ]
    second_order = [
        replace_random_words(text, 2, 500 + seed)
        for seed, text in enumerate(variants[4::7])
    ]
    windows = [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 280, 7)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(seed, 12)}"
        for seed in range(1000, 1040)
    ]
    return [*variants, *second_order, *windows, *shared_prefix_texts, *variants[:5]]


def test_clusters_match_brute_force():
    texts = make_overlapping_texts()
    assert_same_rows(
        find_near_duplicates(make_docs_df(texts), SIMILARITY),
        cluster_by_brute_force(texts),
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_duplicates_across_blocks_of_large_group():
    texts = make_overlapping_texts()
    small_block_size = BlockSize(texts=8, shingles=900, sketches=16)
    docs_df = with_conflicting_columns(make_docs_df(texts))
    expected_ids = [row[:1] for row in cluster_by_brute_force(texts) if row[-1]]
    assert_same_rows(
        drop_near_duplicates(docs_df, SIMILARITY, small_block_size).select("doc_id"),
        expected_ids,
    )


def test_handles_edge_case_rows_and_threshold_boundary():
    words = generate_text(1, 102).split()
    long_text = generate_text(2, 150_000)
    # Input doc_id and text, followed by the expected shingle count, component ID and kept flag.
    cases = [
        (1, None, 0, 1, True),
        (2, "", 0, 2, True),
        (3, " \n", 0, 3, True),
        (4, "One two", 1, 4, True),
        (5, "one\tTWO ", 1, 4, False),
        (None, "one two", 1, 4, False),
        (6, "É b", 1, 6, True),
        (6, "É b", 1, 6, True),
        (7, "é b", 1, 7, True),
        (None, "a a a a a", 1, None, True),
        (8, " ".join(words), 100, 8, True),
        (9, " ".join(words[:87]), 85, 8, False),
        (10, " ".join(words[16:]), 84, 10, True),
        (11, long_text, len(shingles(long_text)), 11, True),
        (12, long_text + " end", len(shingles(long_text)) + 1, 11, False),
    ]
    docs_df = with_conflicting_columns(documents(case[:2] for case in cases))
    assert_same_rows(
        find_near_duplicates(docs_df, SIMILARITY),
        [(case[0], *case[2:]) for case in cases],
    )
    deduped_df = drop_near_duplicates(docs_df, SIMILARITY)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [case[:2] for case in cases if case[-1]]
    )


@pytest.mark.usefixtures("as_if_large")
def test_retained_rows_are_unchanged_on_both_prefilter_branches():
    expected_rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 20)),
        (3, generate_text(2, 20)),
        (3, generate_text(2, 20)),
    ]
    docs_df = with_conflicting_columns(
        documents(
            [*expected_rows, (4, generate_text(2, 20)), (None, generate_text(2, 21))]
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), expected_rows)


def test_empty_input_returns_empty_result():
    assert find_near_duplicates(documents([])).isEmpty()


def test_tile_count_is_linear_for_dominant_connected_component(spark):
    members_df = spark.range(10_000).selectExpr(
        "0L AS leader", "id AS node", "id >= 50 AS is_major", "0.01D AS load"
    )
    tile_sizes = (
        assign_tiles(members_df, members_df["load"], groups=1)
        .groupBy(*TILE_COLUMNS)
        .count()
        .collect()
    )
    assert len(tile_sizes) == 101 and max(row["count"] for row in tile_sizes) < 200


def test_sketches_estimate_high_similarity_without_false_negatives_at_threshold():
    pairs = [(generate_text(seed, 102), generate_text(seed, 87)) for seed in range(300)]
    estimates = []
    for first, second in (SIMILARITY.sign(pair) for pair in pairs):
        sketches = sketch_matrix([first[2], second[2]])
        distance = int(sketch_distances(sketches[0], sketches)[1])
        assert distance <= SIMILARITY.max_sketch_distance and set(first[1]) & set(
            second[1]
        )
        log_term = np.log(1 - 2 * distance / SKETCH_BITS)
        estimates.append(1 + SKETCH_BITS / (4 * SIMILARITY.samples) * log_term)
    assert (
        mean(estimates) == pytest.approx(0.85, abs=0.005) and stdev(estimates) < 0.025
    )

    dissimilar = sketch_matrix(
        [
            signature[2]
            for signature in SIMILARITY.sign(
                [generate_text(1, 102), generate_text(1, 57)]
            )
        ]
    )
    assert (
        sketch_distances(dissimilar[0], dissimilar)[1] > SIMILARITY.max_sketch_distance
    )
