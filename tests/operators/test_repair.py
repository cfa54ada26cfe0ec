from datetime import datetime
from math import inf, nan

import pytest

from deckstrata.operators.repair import repair_types
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df


def collect_repaired_values(source_type, target_type, raw_values):
    df = make_df(f"id int, v {source_type}", *enumerate(raw_values))
    repaired_df = repair_types(df, {"id": "int", "v": target_type}, "id").repaired
    assert dict(repaired_df.dtypes)["v"] == target_type
    return [(row.v, row.bad_columns) for row in sorted(repaired_df.collect())]


def test_casts_in_range_whole_numbers_to_int():
    raw_values = [-(2.0**31), 2.0**31 - 1, -0.0, None, nan]
    expected = [-(2**31), 2**31 - 1, 0, None, None]
    assert collect_repaired_values("double", "int", raw_values) == [
        (value, None) for value in expected
    ]


def test_flags_fractional_and_out_of_range_numbers_as_invalid():
    assert (
        collect_repaired_values("double", "int", [2.5, inf, -inf, 2.0**31, 1e300])
        == [(None, "v")] * 5
    )


def test_casts_only_zero_and_one_to_boolean():
    expected = [(False, None), (True, None), (None, None), (None, "v"), (None, "v")]
    assert collect_repaired_values("int", "boolean", [0, 1, None, 2, -1]) == expected


def test_floors_nanoseconds_to_microseconds_regardless_of_time_zone():
    epoch_nanos = [-1, 1999, 1_741_487_400_000_000_999]
    expected = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(1970, 1, 1, 0, 0, 0, 1),
        datetime(2025, 3, 9, 2, 30),
    ]
    assert collect_repaired_values("bigint", "timestamp_ntz", epoch_nanos) == [
        (ts, None) for ts in expected
    ]


def test_rejected_rows_keep_raw_values_and_key_is_not_cast():
    df = make_df(
        "id double, a double, b int, extra string",
        (0.5, 1.5, 2, "x"),
        (1.0, 1.0, 1, "y"),
    )
    result = repair_types(
        df, {"id": "int", "a": "int", "b": "boolean", "new": "string"}, "id"
    )
    assert_same_rows(
        result.repaired, [(0.5, None, None, None, "a,b"), (1.0, 1, True, None, None)]
    )
    assert_same_rows(result.rejected, [(0.5, 1.5, 2, "x", "a,b")])


def test_unsupported_conversion_raises_type_error():
    with pytest.raises(TypeError, match="v is string"):
        collect_repaired_values("string", "int", [])
