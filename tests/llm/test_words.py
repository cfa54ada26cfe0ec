import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deckstrata.llm import tasks
from deckstrata.llm.words import Words, alphanumeric, not_ascii_space
from tests.llm.corpus import apply_to_texts

texts = st.lists(st.text("ab é\t\n\x00\xa0😀.1", max_size=30), max_size=6)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def decode_words(words):
    return [
        "".join(map(chr, word)) for word in np.split(words.letters, words.bounds)[1:-1]
    ]


@deterministic_settings
@given(texts)
def test_tokenization_matches_regex(batch):
    for is_letter, pattern in (
        (not_ascii_space, r"[^\x20\x09-\x0D]+"),
        (alphanumeric, r"[^\W_]+"),
    ):
        words, expected = Words.split(batch, is_letter), [
            re.findall(pattern, t) for t in batch
        ]
        assert decode_words(words) == sum(expected, [])
        assert words.counts.tolist() == [len(tokens) for tokens in expected]


@deterministic_settings
@given(texts)
def test_hashes_map_one_to_one_to_words_and_prefixes(batch):
    words = Words.split(batch, not_ascii_space)
    word_hashes, prefix_hashes = words.hashes([2]).tolist()
    for hashes, tokens in (
        (word_hashes, decode_words(words)),
        (prefix_hashes, [w[:2] for w in decode_words(words)]),
    ):
        assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))
    vocabulary, word_ids = words.vocabulary()
    assert [decode_words(vocabulary)[word_id] for word_id in word_ids] == decode_words(
        words
    )


@deterministic_settings
@given(texts)
def test_subwords_do_not_cross_word_boundaries(batch):
    words = Words.split(batch, not_ascii_space)
    word_indices, features = words.subwords((2, 4), bits=40)
    for index, word in enumerate(decode_words(words)):
        word_features = Words.split([word], not_ascii_space).subwords((2, 4), bits=40)[
            1
        ]
        assert features[word_indices == index].tolist() == word_features.tolist()
        assert len(word_features) == 1 + (len(word) + 1) + (len(word) - 1)


def test_text_udf_processes_each_text_once_with_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_CHARS", 5)
    length_udf = tasks.make_text_udf(
        lambda chunk: [len(text) for text in chunk], "long"
    )
    assert (
        apply_to_texts(length_udf, [None, "", "😀" * 9, "ab"] * 5) == [0, 0, 9, 2] * 5
    )
    # Synthetic input containing invalid UTF-8.
    assert (
        spark.range(1).select(length_udf(F.lit(b"a\xff").cast("string"))).first()[0]
        == 2
    )
