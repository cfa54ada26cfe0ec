"""Tag rows using a table of substring match rules."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column

# Rules are sent to every task as one array literal. Larger rule tables are rejected, not truncated.
MAX_RULE_BYTES = 16 * 2**20

_RULE_TYPE = "struct<tag_name: string, rule_id: bigint, match_text: string>"


def with_tags(
    rows: DataFrame,
    id_columns: Sequence[str],
    rules: DataFrame,
    match_fields: Sequence[str],
) -> DataFrame:
    """Return ``id_columns`` and a ``tags`` array for each row, computed during the scan.

    A rule (``rule_id``, ``tag_name``, ``match_field``, ``match_text``) matches if the field contains
    the text as a substring, after lowercasing both. Wildcards are not supported. Rules with no tag
    or text, or that target a column outside ``match_fields``, are ignored.

    The array is sorted by ``tag_name`` and includes each tag's ``rule_count`` and
    ``first_rule_id``. It is empty if no rule matches.
    """
    field_values = F.array(*(F.lower(column(name)) for name in match_fields))
    matches_by_field = F.zip_with(
        field_values,
        _rules_by_field(rules, match_fields),
        lambda text, field_rules: F.filter(
            field_rules, lambda rule: text.contains(rule.match_text)
        ),
    )
    # After sorting, each tag's matches are contiguous and the first has the lowest rule ID.
    start_offsets_sql = """array_compact(transform(
        _matches, (rule, n) -> IF(rule.tag_name <=> get(_matches, n - 1).tag_name, NULL, n)))"""
    tags_sql = """transform(_starts, (start, n) -> struct(
        _matches[start].tag_name AS tag_name,
        bigint(coalesce(get(_starts, n + 1), size(_matches)) - start) AS rule_count,
        _matches[start].rule_id AS first_rule_id))"""
    id_exprs = [column(name) for name in id_columns]
    return (
        rows.select(
            *id_exprs, F.sort_array(F.flatten(matches_by_field)).alias("_matches")
        )
        .withColumn("_starts", F.expr(start_offsets_sql))
        .select(*id_exprs, F.expr(tags_sql).alias("tags"))
    )


def _rules_by_field(rules: DataFrame, match_fields: Sequence[str]) -> Column:
    """Build a literal column containing one array of valid rules per field."""
    rule_struct = F.struct(
        "tag_name", "rule_id", F.lower("match_text").alias("match_text")
    )
    valid_rules_df = rules.filter(
        F.col("match_field").isin(*match_fields)
        & F.col("tag_name").isNotNull()
        & (F.col("match_text") != "")
    ).select("match_field", rule_struct.alias("rule"))
    size_bytes = (
        valid_rules_df.agg(F.sum(F.octet_length(F.to_json("rule")))).first()[0] or 0
    )
    if size_bytes > MAX_RULE_BYTES:
        raise ValueError(
            f"the tag rules take {size_bytes} bytes; at most {MAX_RULE_BYTES} are possible"
        )
    rule_rows = valid_rules_df.collect()
    by_field = [
        [row.rule.asDict() for row in rule_rows if row.match_field == name]
        for name in match_fields
    ]
    return F.from_json(F.lit(json.dumps(by_field)), f"array<array<{_RULE_TYPE}>>")
