"""Table names, column names and data types for the card database."""

from collections.abc import Mapping

SOURCE_TABLES = (
    "cards",
    "spawnables",
    "forecast",
    "exile",
    "synergy_tag_rules",
    "synergy_combo_rules",
)

CARD_KEY = "card_id"

# Card columns retained in Silver, in table order.
CARD_TYPES = {
    "card_id": "bigint",
    "card_name": "string",
    "card_type": "string",
    "card_nation": "string",
    "card_rarity": "string",
    "card_sub_type": "string",
    "cost_to_play": "int",
    "cost_to_operate": "int",
    "attack": "int",
    "hit_point": "int",
    "keywords": "string",
    "card_effect": "string",
    "is_veteran": "boolean",
    "veteran_cost_to_operate": "int",
    "veteran_attack": "int",
    "veteran_hit_point": "int",
    "veteran_keywords": "string",
    "veteran_effect": "string",
    "status": "string",
    "expansion": "string",
    "is_permanent_pool": "boolean",
    "is_spawnable": "boolean",
    "is_forecastable": "boolean",
}
CARD_COLUMNS = tuple(CARD_TYPES)
CARD_ATTRIBUTES = CARD_COLUMNS[1:]

CARD_STATS = ("cost_to_play", "cost_to_operate", "attack", "hit_point")
CARD_FLAGS = ("is_veteran", "is_permanent_pool", "is_spawnable", "is_forecastable")
CARD_LABELS = (
    "card_type",
    "card_nation",
    "card_rarity",
    "card_sub_type",
    "status",
    "expansion",
)
VETERAN_STATS = ("veteran_cost_to_operate", "veteran_attack", "veteran_hit_point")
VETERAN_COLUMNS = (*VETERAN_STATS, "veteran_keywords", "veteran_effect")

# Value columns of a spawned child, in table order after card_id and child_card_id.
SPAWN_VALUE_TYPES = {
    "spawn_card_name": "string",
    "spawn_card_type": "string",
    "spawn_keywords": "string",
    "spawn_card_cost": "int",
    "spawn_cost_to_operate": "int",
    "spawn_attack": "int",
    "spawn_hit_point": "int",
    "spawn_card_effect": "string",
    "spawn_6k_card_name": "string",
    "spawn_6k_card_effect": "string",
    "spawn_9k_card_name": "string",
    "spawn_9k_card_effect": "string",
    "spawn_12k_card_name": "string",
    "spawn_12k_card_effect": "string",
}
SPAWN_VALUE_COLUMNS = tuple(SPAWN_VALUE_TYPES)

EXILE_VALUE_COLUMNS = ("exile_card_id", "also_used_by")

# Silver column types for each source table.
SILVER_TYPES = {
    "cards": CARD_TYPES,
    "spawnables": {"card_id": "bigint", "child_card_id": "bigint", **SPAWN_VALUE_TYPES},
    "forecast": {
        "forecast_id": "bigint",
        "parent_card_name": "string",
        "forecast_card_name": "string",
        "forecast_card_cost": "int",
        "forecast_card_effect": "string",
    },
    "exile": {"card_id": "bigint", "exile_card_id": "bigint", "also_used_by": "string"},
    "synergy_tag_rules": {
        "rule_id": "bigint",
        "tag_name": "string",
        "match_field": "string",
        "match_text": "string",
    },
    "synergy_combo_rules": {
        "combo_id": "bigint",
        "first_tag": "string",
        "second_tag": "string",
        "synergy_score": "int",
        "combo_note": "string",
    },
}

# Columns that exist only in the source and Bronze.
AUDIT_TYPES = {"created_date": "timestamp_ntz", "modified_date": "timestamp_ntz"}
AUDIT_COLUMNS = tuple(AUDIT_TYPES)
CARD_IMAGE_PATHS = ("card_image_path", "veteran_image_path", "thumb_image_path")
SPAWN_IMAGE_PATHS = (
    "spawn_image_paths",
    "spawn_6k_image_paths",
    "spawn_9k_image_paths",
    "spawn_12k_image_paths",
)
FORECAST_IMAGE_PATHS = ("forecast_card_image_path", "parent_card_image_path")

# Gold tables built by filtering the catalogue on a single flag.
FLAG_TABLES = {
    "eligible_for_forecast": "is_forecastable",
    "veteran_cards": "is_veteran",
    "permanent_pool_cards": "is_permanent_pool",
}


def _build_ddl(*schemas: Mapping[str, str]) -> str:
    return ", ".join(
        f"{name} {dtype}" for schema in schemas for name, dtype in schema.items()
    )


# Explicit schemas for the streaming file sources.
CARD_EDIT_SCHEMA = _build_ddl(
    {"edit_id": "bigint", "shipped_at": "timestamp_ntz", "is_deleted": "boolean"},
    CARD_TYPES,
    dict.fromkeys(CARD_IMAGE_PATHS, "string"),
    AUDIT_TYPES,
)
SPAWNABLE_SCHEMA = _build_ddl(
    SILVER_TYPES["spawnables"], dict.fromkeys(SPAWN_IMAGE_PATHS, "string"), AUDIT_TYPES
)
