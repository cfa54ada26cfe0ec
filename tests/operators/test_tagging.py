from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from deckstrata.operators import tagging
from deckstrata.operators.tagging import with_tags
from tests.support.awkward import TEXTS
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_operators
from tests.support.tables import make_df

FIELDS = ("a", "b")
ROWS = [
    (index, *texts) for index, texts in enumerate(zip([*TEXTS, None], [None, *TEXTS]))
]
SEARCH_TERMS = [*TEXTS[:-1], "%", "_", ".", "LONG LONG TAIL", "long long tale", None]
RULES = [
    (index, tag, field, search_term)
    for index, (search_term, field) in enumerate(
        product(SEARCH_TERMS, ["a", "b", "A", None])
    )
    for tag in [["tempo", "Tempo", "it's", "", None][index % 5]]
]
RULE_SCHEMA = "rule_id bigint, tag_name string, match_field string, match_text string"


def compute_expected_tags(rules):
    matches = defaultdict(list)
    for (row_id, *texts), (rule_id, tag, field, search_term) in product(ROWS, rules):
        text = dict(zip(FIELDS, texts)).get(field)
        if (
            tag is not None
            and search_term
            and text
            and search_term.lower() in text.lower()
        ):
            matches[row_id, tag].append(rule_id)
    return [
        (row_id, tag, len(rule_ids), min(rule_ids))
        for (row_id, tag), rule_ids in matches.items()
    ]


def compute_tags(rules):
    df = make_df("id int, a string, b string", *ROWS)
    tagged_df = with_tags(df, ["id"], make_df(RULE_SCHEMA, *rules), FIELDS)
    return tagged_df.select("id", F.inline("tags"))


@pytest.mark.parametrize("count", [0, 45, 501, 5000])
def test_rules_match_literal_substrings_without_shuffle(count):
    rules = [(rule_id, *RULES[rule_id % len(RULES)][1:]) for rule_id in range(count)]
    assert_same_rows(compute_tags(rules), compute_expected_tags(rules))
    assert "Exchange" not in get_plan_operators(compute_tags(rules))


def test_rejects_rules_exceeding_size_limit(monkeypatch):
    monkeypatch.setattr(tagging, "MAX_RULE_BYTES", 100)
    with pytest.raises(ValueError, match="at most 100"):
        compute_tags(RULES)
