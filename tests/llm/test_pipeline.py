import pytest

import corpus_pipeline
from deckstrata.sources.scratch import store
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import values
from tests.support.tables import write_folder

BENCHMARK_ITEM = generate_text(100, 30)
TEXTS = {
    1: None,
    2: "12345",
    3: generate_text(3, 200),
    4: generate_text(3, 200),
    5: generate_text(5, 200),
    6: replace_random_words(generate_text(5, 200), 2, seed=6),
    7: f"{generate_text(7, 100)} {BENCHMARK_ITEM} {generate_text(8, 70)}",
    8: generate_text(9, 200),
    9: generate_text(10, 200),
}


@pytest.fixture
def folder(tmp_path):
    docs = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
        for doc_id, text in TEXTS.items()
    ]
    return write_folder(
        tmp_path,
        {"documents": docs, "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}]},
    )


def test_each_stage_processes_previous_stage_output(spark, folder, monkeypatch):
    doc_ids_by_stage = []

    def store_spy(df, **options):
        stored = store(df, **options)
        doc_ids_by_stage.append(values(stored.rows, "doc_id"))
        return stored

    monkeypatch.setattr(corpus_pipeline, "store", store_spy)
    mix_df = corpus_pipeline.run(spark, folder)
    assert doc_ids_by_stage[:4] == [
        [3, 4, 5, 6, 7, 8, 9],
        [4, 5, 6, 7, 8, 9],
        [4, 5, 7, 8, 9],
        [4, 5, 8, 9],
    ]
    assert mix_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "position",
    ]
    assert values(mix_df.filter("epoch = 0"), "doc_id") == [4, 5, 8, 9]
    assert values(mix_df, "position") == list(range(0, 1200, 200))


@pytest.mark.parametrize(
    ("name", "rows_kept"),
    [
        ("language_id", 4),
        ("exact_dedup", 4),
        ("near_dedup", 7),
        ("decontamination", 6),
        ("source_mix", 7),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, rows_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    duplicate_row = (1, generate_text(1, 50), "en", "a")
    edge_cases = [
        (None, None),
        (2, None),
        (3, ""),
        (None, generate_text(2, 50), None, "a"),
        duplicate_row,
        duplicate_row,
    ]
    docs_df = with_conflicting_columns(
        documents([*edge_cases, (4, f"{generate_text(4, 100_000)} {BENCHMARK_ITEM}")])
    )
    result_df = stage(spark, docs_df, folder)
    assert (
        result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
        and result_df.count() == rows_kept
    )
    assert stage(spark, documents([]), folder).isEmpty()
