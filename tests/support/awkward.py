"""A small synthetic card database of edge-case values.

Values are sampled from short lists so that ties, duplicates and matches are frequent. Only the
source's guarantees hold: master tables have unique keys, and rows sharing an edit ID are identical.
"""

from datetime import datetime
from math import inf, nan
from random import Random

from tests.support.tables import get_column_types

HOT_CARD_ID = 7
CARD_IDS = [-(2**63), -5, 0, 2**32, 2**53 + 1, 2**63 - 1, *range(1, 55)]

TEXTS = [
    *(
        "",
        " ",
        "Walker",
        "walker",
        " WALKER ",
        "Walker\t",
        "null",
        "a,b",
        "ab",
        "a",
        "b",
    ),
    *("Drávo", "Drávo", "DRÁVO", "～", "\U0001f0cf", "two\nlines"),
    *(
        "50%",
        "a_b",
        "a.b",
        "(twice",
        "it's",
        '"quoted"',
        "back\\slash",
        "${HOME}",
        "{x}",
    ),
    "long " * 1500 + "tail",
]
TIMES = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 8, 2, 45),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 10),
    datetime(2025, 6, 1),
    datetime(2025, 6, 2),
    datetime(2025, 6, 2, 0, 0, 0, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(9999, 12, 31, 23, 59, 59, 999999),
]
VALUES_BY_TYPE = {
    "string": TEXTS,
    "int32": [-(2**31), -1, 0, 0, 1, 1, 2, 5, 2**31 - 1],
    "int64": [-(2**63), -1001, -1, 0, 999, 1_741_487_400_000_000_999, 2**63 - 1],
    "double": [nan, inf, -inf, -0.0, 1.0, 2.5, -(2.0**31), 2.0**31 - 1, 2.0**31, 1e300],
    "bool": [True, True, False],
    "timestamp[us]": TIMES,
}
TAGS = ["tempo", "Tempo", "it's", ""]
VALUES_BY_COLUMN = {
    "card_id": [HOT_CARD_ID] * 30 + CARD_IDS,
    "child_card_id": [None] * 60 + CARD_IDS,
    "exile_card_id": CARD_IDS,
    "card_nation": ["", "Orvanth", "orvanth ", "～", "\U0001f0cf"],
    "status": ["Active", "active", "Retired"],
    "is_deleted": [True, False, False],
    "match_field": [
        "keywords",
        "card_effect",
        "card_type",
        "card_sub_type",
        "Keywords",
        "status",
    ],
    "tag_name": TAGS,
    "first_tag": [*TAGS, "unknown"],
    "second_tag": TAGS,
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate records for all nine tables, keyed by table name."""
    rng = Random(seed)

    def generate_record(table: str, **overrides: object) -> dict:
        record = {
            column: (
                None
                if rng.random() < 0.2
                else rng.choice(VALUES_BY_COLUMN.get(column, VALUES_BY_TYPE[dtype]))
            )
            for column, dtype in get_column_types(table).items()
        }
        return record | overrides

    def generate_variant(table: str, original: dict, **overrides: object) -> dict:
        column = rng.choice(list(original))
        return original | {column: generate_record(table)[column]} | overrides

    def generate_with_duplicates(table: str, count: int) -> list[dict]:
        records = [generate_record(table) for _ in range(count)]
        near_duplicates = [
            generate_variant(table, original)
            for original in rng.choices(records, k=count // 3)
        ]
        return [*records, *near_duplicates, *rng.choices(records, k=count // 5), {}, {}]

    templates = [generate_record("cards") for _ in range(25)]
    cards_by_id = {
        key: generate_variant("cards", rng.choice(templates), card_id=key)
        for key in CARD_IDS
    }
    cards_by_id[HOT_CARD_ID]["is_spawnable"] = True
    cards = [
        card
        for key, card in cards_by_id.items()
        if key == HOT_CARD_ID or rng.random() < 0.9
    ]
    previous_cards = [
        generate_variant("cards", card, card_id=key) if rng.random() < 0.5 else card
        for key, card in cards_by_id.items()
        if rng.random() < 0.9
    ]

    def generate_edit(edit_id: int) -> dict:
        record = generate_record(
            "card_edits", edit_id=edit_id, shipped_at=rng.choice(TIMES)
        )
        preserved_fields = {
            column: record[column] for column in ("card_id", "modified_date")
        }
        return record | rng.choice(templates[:3]) | preserved_fields

    edits = [generate_edit(edit_id) for edit_id in rng.sample(range(-100, 200), 200)]
    return {
        "cards": [*cards, {"card_id": 100}, {"card_id": 101}],
        "cards_previous": previous_cards,
        "cards_legacy": [
            generate_record("cards_legacy", card_id=key) for key in CARD_IDS
        ],
        "card_edits": edits + rng.choices(edits, k=30),
        "spawnables": generate_with_duplicates("spawnables", 240),
        "exile": generate_with_duplicates("exile", 60),
        "forecast": [generate_record("forecast", forecast_id=key) for key in range(10)],
        "synergy_tag_rules": [
            generate_record("synergy_tag_rules", rule_id=key) for key in CARD_IDS
        ],
        "synergy_combo_rules": [
            generate_record("synergy_combo_rules", combo_id=key) for key in range(25)
        ],
    }
