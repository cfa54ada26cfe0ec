"""Tests for secret detection. All keys, passwords and hosts are fake."""

import re
from random import Random

from deckstrata.llm.credentials import find_secrets
from tests.llm.corpus import documents, make_docs_df, with_conflicting_columns
from tests.support.compare import assert_same_rows

ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "madeUp0Key/madeUp1Key+madeUp2"
HEX = "0badc0de" * 3
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_high_confidence_spans(text):
    """Return (kind, start, end) of each high-confidence span, using plain reference regexes."""
    matches = [
        *(
            (m.start(), 0, m.end())
            for m in re.finditer(f"(?ai){ASSIGNMENT_PATTERN}", text)
            if len(m[2]) >= 6
        ),
        *(
            (m.start(), 1, m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            (m.start(), 2, m.end())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, kind, end in sorted(matches)
    ]


def detect_spans(texts, **options):
    rows = find_secrets(make_docs_df(texts), **options).collect()
    return [row.spans for row in sorted(rows, key=lambda row: row.doc_id)]


def test_high_confidence_spans_match_brute_force():
    fragments = ["Token", "secret", "API_KEY", "pasſword", "=", ": ", '"', " ", "\n\n"]
    fragments += ["😀", "é", "abc"]
    fragments += ["AKIA", "A1B2C3D4", "0badc0de1234", "passwd='", "secret:token:"]
    texts = ["".join(Random(seed).choices(fragments, k=60)) for seed in range(500)]
    expected = [find_high_confidence_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    for spans, expected_spans in zip(detect_spans(texts), expected):
        high_confidence = [
            span for span in spans if span.kind in ("assign", "access", "hex")
        ]
        assert [
            (span.kind, span.start, span.end) for span in high_confidence
        ] == expected_spans


def test_low_confidence_candidates_require_complementary_match_in_scope():
    cases = {
        f"😀 {ACCESS} {RANDOM}": [("access", ACCESS, True), ("random", RANDOM, True)],
        f"{RANDOM} {RANDOM}": [],
        f"{ACCESS}\n \n{RANDOM}": [("access", ACCESS, False)],
        f"{ACCESS}\n[other]\n{RANDOM}": [("access", ACCESS, False)],
        f"{ACCESS}{' ' * 40}{RANDOM}": [
            ("access", ACCESS, True),
            ("random", RANDOM, True),
        ],
        f"{ACCESS}{' ' * 41}{RANDOM}": [("access", ACCESS, False)],
        "user=ann host=db.example.com": [],
        "pwd: x1\nuser = 'ann'": [("passcode", "x1", True), ("account", "ann", True)],
        "db://ann:x1@db.example.com:5432/a": [
            ("endpoint", "db.example.com:5432", True),
            ("url_password", "x1", True),
        ],
        f"192.0.2.1:22 password={RANDOM}": [
            ("endpoint", "192.0.2.1:22", True),
            ("assign", RANDOM, True),
        ],
        f"https://example.com/{RANDOM}": [],
    }
    for (text, expected), spans in zip(
        cases.items(), detect_spans(list(cases), reach=40)
    ):
        assert [
            (s.kind, text[s.value_start : s.end], s.is_linked) for s in spans
        ] == expected


def test_handles_edge_case_rows():
    dense_text = f"{ACCESS} {RANDOM}\n" * 20_000
    rows = [(1, None), (2, ""), (3, HEX), (3, HEX), (None, HEX)]
    rows += [(4, dense_text), (5, "g" * 10**6 + HEX)]
    result_df = find_secrets(with_conflicting_columns(documents(rows)))
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(spans)", "array_max(spans.end)"),
        [(1, 0, None), (2, 0, None), (3, 1, 24), (3, 1, 24), (None, 1, 24)]
        + [(4, 40_000, len(dense_text) - 1), (5, 1, 10**6 + 24)],
    )
    assert find_secrets(documents([])).isEmpty()
