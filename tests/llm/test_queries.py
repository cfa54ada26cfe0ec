"""Validate queries on the sample tables against SQL, brute-force results and held-out labels."""

import html
import re
from hashlib import sha256
from zlib import crc32

import pytest

from deckstrata.llm import queries
from tests.llm.test_credentials import find_high_confidence_spans
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import (
    make_df,
    get_sample_folder,
    read_sample_records,
    write_folder,
)

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def tables():
    return {
        table: read_sample_records(table, SCALE)
        for table in ("documents", "labels", "benchmark")
    }


@pytest.fixture
def answer(spark):
    return lambda query: query(spark, get_sample_folder(SCALE))


def assign_fold(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup"])
def test_query_matches_reference_sql(answer, name):
    statement = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(
        answer(getattr(queries, name)), statement, get_sample_folder(SCALE)
    )


def test_source_mix_is_within_one_document_of_each_target(answer, tables):
    rows = answer(queries.source_mix).collect()
    sizes = [(doc["doc_id"], len(doc["text"].split())) for doc in tables["documents"]]
    assert_same_rows([(row.doc_id, row.size) for row in rows], sizes)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size for _, size in sizes))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_license_scan_finds_all_notices(answer, tables):
    notices = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "General Public License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    expected = [
        (doc["doc_id"], license_id)
        for doc in tables["documents"]
        for license_id, notice in notices.items()
        if notice in doc["text"]
    ]
    assert_same_rows(answer(queries.license_scan).select("doc_id", "license"), expected)


def test_benchmark_leaks_match_substring_search(answer, tables):
    actual = {
        row.doc_id: row.item_ids for row in answer(queries.benchmark_leaks).collect()
    }
    assert actual == {
        doc["doc_id"]: [
            item["item_id"]
            for item in tables["benchmark"]
            if item["text"] in doc["text"]
        ]
        for doc in tables["documents"]
    }


def test_language_id_is_accurate_on_held_out_documents(answer, tables):
    langs = {doc["doc_id"]: doc["lang"] for doc in tables["documents"]}
    langs = {
        doc_id: lang for doc_id, lang in langs.items() if assign_fold(doc_id, 5) == 0
    }
    held_out_df = answer(queries.language_id).filter("held_out")
    predictions = dict(held_out_df.select("doc_id", "lang_pred").collect())
    assert predictions.keys() == langs.keys() and len(
        predictions.items() & langs.items()
    ) >= 0.99 * len(langs)


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out", "accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.97),
        (queries.toxicity_scores, "toxic", 4, 2, 0.92),
    ],
)
def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, answer, tables, tmp_path, query, label, folds, held_out, accuracy
):
    rows = {row.doc_id: row for row in answer(query).collect()}
    assert all(
        row.held_out == (assign_fold(doc_id, folds) == held_out)
        for doc_id, row in rows.items()
    )
    held_out_labels = [
        record for record in tables["labels"] if rows[record["doc_id"]].held_out
    ]
    correct = [
        record
        for record in held_out_labels
        if rows[record["doc_id"]].predicted == record[label]
    ]
    assert len(correct) >= accuracy * len(held_out_labels)

    modified_tables = {
        "documents": [
            doc | {"lang": "xx", "source": None} for doc in tables["documents"]
        ],
        "labels": [
            r | {label: 1 - r[label]} if r in held_out_labels else r
            for r in tables["labels"]
        ],
    }
    rescored_df = query(spark, write_folder(tmp_path, modified_tables)).select(
        "doc_id", "score"
    )
    assert_same_rows(rescored_df, [(row.doc_id, row.score) for row in rows.values()])


def test_extracts_article_text_from_every_page(answer):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        answer(queries.page_texts),
        map(extract_article, read_sample_records("pages", SCALE)),
    )


def test_secrets_match_brute_force(answer, tables):
    def build_expected_row(doc):
        spans = find_high_confidence_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        return (
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert_same_rows(
        answer(queries.secret_scan), map(build_expected_row, tables["documents"])
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.source_mix, "size long, source_size long, target double, taken long"),
        (queries.benchmark_leaks, "contaminated boolean, item_ids array<long>"),
        (queries.language_id, "held_out boolean, lang_pred string, score double"),
        (queries.toxicity_scores, "held_out boolean, score double, predicted int"),
        (queries.page_texts, "url string, text string, n_chars long"),
        (queries.quality_scores, "held_out boolean, score double, predicted int"),
        (
            queries.secret_scan,
            "n_assign long, n_access long, n_hex long, base_sha256 string",
        ),
    ],
)
def test_all_null_input_returns_one_row_per_input_row(spark, tmp_path, query, columns):
    tables = dict.fromkeys(("documents", "labels", "benchmark", "pages"), [{}, {}])
    result_df = query(spark, write_folder(tmp_path, tables))
    expected_dtypes = make_df(columns).dtypes
    assert result_df.dtypes[1 : len(expected_dtypes) + 1] == expected_dtypes
    first, second = result_df.select(
        [name for name, _ in expected_dtypes if name != "url"]
    ).collect()
    assert first == second and None not in tuple(first)
