"""Detect benchmark contamination in training texts with BM25 retrieval and n-gram verification.

Spark splits the benchmark items into segments and computes BM25 term weights over the whole
benchmark. Each text is split into passages that overlap by one segment length, and each passage
queries the index for all segments that reach the score threshold. BM25 ignores word order, so a
candidate item is only reported if its question or answer also shares enough n-grams with the text.

The index is sent to the executors, so the corpus is never shuffled. A benchmark too large for one
index is sharded, which takes one pass over the corpus per shard and gives the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckstrata.llm.columns import text_or_empty
from deckstrata.llm.running import with_running_total
from deckstrata.llm.tasks import make_text_udf
from deckstrata.llm.wand import BlockMaxIndex
from deckstrata.llm.words import (
    Words,
    alphanumeric,
    not_ascii_space,
    run_indices,
    concat_ranges,
)
from deckstrata.operators.skew import lookup_join
from deckstrata.sources.scratch import store

K1, B = 1.2, 0.75

SEGMENT_WORDS = 32
PASSAGE_STRIDE = 64
PASSAGE_WORDS = PASSAGE_STRIDE + SEGMENT_WORDS


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting a benchmark item in a text, ignoring case and punctuation.

    A passage retrieves a segment if it reaches ``min_score`` times the segment's BM25 self-score.
    A field's overlap is the fraction of its words covered by n-grams of length ``run_words`` that
    also occur in the text. An item has leaked if its two fields combined reach ``min_overlap``, if
    a single field of at least ``telling_words`` words does, or if at least ``copied_words`` words
    overlap, regardless of item length. Items shorter than one n-gram are never reported, because
    a match would be indistinguishable from chance.
    """

    min_score: float = 0.4
    run_words: int = 5
    min_overlap: float = 0.6
    telling_words: int = 13
    copied_words: int = 50


class _Item(NamedTuple):
    item_id: Any
    question: list[int]
    answer: list[int]


class _Shard(NamedTuple):
    index: BlockMaxIndex
    item_of_segment: np.ndarray
    items: dict[int, _Item]


def detect_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = 1_000_000,
    text_column: str = "text",
) -> DataFrame:
    """Return each input row as a ``document`` struct with a sorted array of its ``leaks``.

    ``items`` has nullable ``item_id``, ``question`` and ``answer`` columns, and is deduplicated.
    Each leak has ``item_id``, ``score`` (of the best segment), ``question_overlap`` and
    ``answer_overlap`` (null if that field is empty). Each index shard holds about ``shard_words``
    words, exceeding that by at most one item.

    Null and empty texts have no leaks, and none are reported if ``items`` is empty. Rows are
    processed independently, regardless of id or other columns. Empty input gives an empty result.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    overlap_fields = "question_overlap: double, answer_overlap: double"
    leaks_type = f"array<struct<item_id: {id_type}, score: double, {overlap_fields}>>"
    tokenized_items = store(_shard_items(items, rule, shard_words)).rows
    postings = store(_build_postings(tokenized_items, rule)).rows

    result = docs.select(
        F.struct("*").alias("document"), F.array().cast(leaks_type).alias("leaks")
    )
    shard_ids = sorted(
        row.shard for row in tokenized_items.select("shard").distinct().collect()
    )
    for shard_id in shard_ids:
        if shard_id != shard_ids[0]:
            # Materialize between shards so a task does not hold every index in memory at once.
            result = store(result).rows
        in_shard = F.col("shard") == shard_id
        search = partial(
            _find_shard_leaks,
            _collect_shard(tokenized_items.filter(in_shard), postings.filter(in_shard)),
            rule,
        )
        shard_leaks = make_text_udf(search, leaks_type)(F.col("document")[text_column])
        result = result.withColumn(
            "leaks", F.sort_array(F.concat("leaks", shard_leaks))
        )
    return result


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in which ``detect_leaks`` finds no leaks, unchanged."""
    docs_with_leaks = detect_leaks(docs, items, rule, text_column=text_column)
    return docs_with_leaks.filter(F.size("leaks") == 0).select("document.*")


def _shard_items(items: DataFrame, rule: LeakRule, shard_words: int) -> DataFrame:
    """Tokenize each item's fields and assign it a numeric ``item`` key and a ``shard``."""

    def tokenize(name: str) -> Column:
        text = F.lower(text_or_empty(name))
        return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0).alias(name)

    word_count = F.size("question") + F.size("answer")
    tokenized_items = items.select(
        "item_id", tokenize("question"), tokenize("answer")
    ).distinct()
    numbered_items = with_running_total(
        tokenized_items.filter(word_count >= rule.run_words),
        "item",
        word_count,
        tokenized_items.columns,
    )
    return numbered_items.withColumn(
        "shard", F.floor((F.col("item") - word_count) / shard_words)
    )


def _build_postings(tokenized_items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return one row per ``segment`` and ``term``, with BM25 weights normalized per segment."""
    word_count = F.size("question") + F.size("answer")
    # A field long enough to leak on its own must be retrievable on its own, so a segment must not
    # span two such fields.
    split_fields = F.least(F.size("question"), F.size("answer")) >= rule.telling_words
    parts = F.when(split_fields, F.array("question", "answer")).otherwise(
        F.array(F.concat("question", "answer"))
    )
    segment_in_part = F.floor(
        F.col("place") * F.ceil(F.col("size") / SEGMENT_WORDS) / F.col("size")
    )
    # The item key is the running word count at the item's end, which leaves room for segment ids.
    part_offset = F.col("item") - word_count + F.col("part") * F.size("question")
    term_counts = store(
        tokenized_items.select("*", F.posexplode(parts).alias("part", "words"))
        .withColumns({"first_word": part_offset, "size": F.size("words")})
        .select(
            "shard",
            "item",
            "first_word",
            "size",
            F.posexplode("words").alias("place", "term"),
        )
        .groupBy(
            "shard",
            "item",
            (F.col("first_word") + segment_in_part).alias("segment"),
            "term",
        )
        .agg(F.count("*").alias("tf"))
    )
    num_segments, total_words = term_counts.rows.agg(
        F.count_distinct("segment"), F.sum("tf")
    ).first()
    idf = F.log1p((num_segments - F.count("*") + 0.5) / (F.count("*") + 0.5))
    idf_by_term = term_counts.rows.groupBy("term").agg(idf.alias("idf"))

    segment_window = Window.partitionBy("segment")
    relative_length = (
        F.sum("tf").over(segment_window) * num_segments / F.lit(total_words)
    )
    saturation = (
        F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * relative_length))
    )
    return (
        lookup_join(term_counts.rows, idf_by_term, "term", term_counts.row_count)
        .withColumn("weight", F.col("idf") * saturation)
        .withColumn("impact", F.col("weight") / F.sum("weight").over(segment_window))
        .select("shard", "item", "segment", "term", "impact")
    )


def _collect_shard(tokenized_items: DataFrame, postings: DataFrame) -> _Shard:
    table = postings.toArrow()
    _, first_indices, entries = np.unique(
        table["segment"].to_numpy(), return_index=True, return_inverse=True
    )
    terms = _hash_words(table["term"].to_pylist())
    items = {
        row.item: _Item(
            row.item_id,
            _hash_words(row.question).tolist(),
            _hash_words(row.answer).tolist(),
        )
        for row in tokenized_items.collect()
    }
    index = BlockMaxIndex.build(terms, entries, table["impact"].to_numpy())
    return _Shard(index, table["item"].to_numpy()[first_indices], items)


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return Words.split([" ".join(words)], not_ascii_space).hashes()[0]


def _find_shard_leaks(
    shard: _Shard, rule: LeakRule, texts: Sequence[str]
) -> list[list[tuple]]:
    words = Words.split([text.lower() for text in texts], alphanumeric)
    hashes = words.hashes()[0]
    passage_counts = np.maximum(-((SEGMENT_WORDS - words.counts) // PASSAGE_STRIDE), 1)
    passage_to_text = run_indices(passage_counts)
    starts = (
        words.offsets[passage_to_text]
        + concat_ranges(0, passage_counts) * PASSAGE_STRIDE
    )
    lengths = np.minimum(words.offsets[passage_to_text + 1] - starts, PASSAGE_WORDS)
    terms = shard.index.term_numbers(hashes)[concat_ranges(starts, lengths)]

    scores_by_text: list[dict[int, float]] = [{} for _ in texts]
    for hits in shard.index.search(run_indices(lengths), terms, rule.min_score):
        items = shard.item_of_segment[hits.entries]
        for passage, item, score in zip(hits.queries, items, hits.scores):
            best_scores = scores_by_text[passage_to_text[passage]]
            best_scores[item] = max(best_scores.get(item, 0), score)
    return [
        (
            _verify_candidates(
                word_hashes.tolist(),
                [(shard.items[item], score) for item, score in best_scores.items()],
                rule,
            )
            if best_scores
            else []
        )
        for word_hashes, best_scores in zip(
            np.split(hashes, words.offsets[1:-1]), scores_by_text
        )
    ]


def _verify_candidates(
    word_hashes: list[int], candidates: Sequence[tuple[_Item, float]], rule: LeakRule
) -> list[tuple]:
    """Return a leak for each candidate whose n-gram overlap with the text satisfies ``rule``."""
    text_ngrams = cache(lambda n: set(_ngrams(word_hashes, n)))

    def count_matched_words(field: list[int]) -> int:
        n = min(rule.run_words, len(field))
        starts = [
            i for i, ngram in enumerate(_ngrams(field, n)) if ngram in text_ngrams(n)
        ]
        return len({start + offset for start in starts for offset in range(n)})

    def compute_overlap(field: list[int]) -> float | None:
        return count_matched_words(field) / len(field) if field else None

    leaks = []
    for item, score in candidates:
        fields, combined = (item.question, item.answer), item.question + item.answer
        eligible_fields = [
            combined,
            *(field for field in fields if len(field) >= rule.telling_words),
        ]
        if (
            max(map(compute_overlap, eligible_fields)) >= rule.min_overlap
            or count_matched_words(combined) >= rule.copied_words
        ):
            leaks.append((item.item_id, round(score, 6), *map(compute_overlap, fields)))
    return leaks


def _ngrams(words: list[int], n: int) -> zip:
    return zip(*(words[offset:] for offset in range(n)))
