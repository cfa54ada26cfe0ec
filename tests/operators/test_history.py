from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest

from deckstrata.operators.history import build_version_history
from tests.support.compare import assert_same_rows
from tests.support.plans import get_largest_task_share
from tests.support.tables import make_df

SCHEMA = "id int, at timestamp_ntz, serial int, gone boolean, name string"

# Daylight saving time starts at 02:00 on this date in the session time zone, skipping an hour.
DST_TRANSITION_NIGHT = datetime(2025, 3, 9, 1)


def build_periods(changes_df):
    return build_version_history(
        changes_df, "id", ["name"], time="at", sequence="serial", deleted="gone"
    )


def compute_expected_periods(changes):
    for key in {change[0] for change in changes}:
        key_changes = sorted(
            (change for change in changes if change[0] == key), key=lambda c: c[1:3]
        )
        states = {
            timestamp: None if is_deleted else (name,)
            for _, timestamp, _, is_deleted, name in key_changes
        }
        starts = [
            (next(timestamps), state)
            for state, timestamps in groupby(states, states.get)
        ]
        ends = [start for start, _ in starts[1:]] + [None]
        active_periods = [
            (state, start, end) for (start, state), end in zip(starts, ends) if state
        ]
        for version, (state, start, end) in enumerate(active_periods, start=1):
            yield key, *state, version, start, end, end is None


@pytest.mark.usefixtures("at_any_size")
def test_history_handles_noop_update_timestamp_tie_delete_and_reinsert():
    days = [datetime(2025, 6, 1) + timedelta(offset) for offset in range(6)]
    changes_df = make_df(
        SCHEMA,
        (1, days[0], 1, True, None),
        (1, days[1], 2, False, None),
        (1, days[2], 3, False, None),
        (1, days[3], 5, False, "wins the tie"),
        (1, days[3], 4, False, "loses the tie"),
        (1, days[4], 6, True, "ignored"),
        (1, days[5], 7, False, "wins the tie"),
    )
    assert_same_rows(
        build_periods(changes_df),
        [
            (1, None, 1, days[1], days[3], False),
            (1, "wins the tie", 2, days[3], days[4], False),
            (1, "wins the tie", 3, days[5], None, True),
        ],
    )


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("minutes_per_state", [1, 7, 50])
def test_periods_are_not_split_at_hot_key_segment_boundaries(minutes_per_state):
    rng = Random(minutes_per_state)
    states = rng.choices(
        [(True, None), (False, None), (False, "a"), (False, "b")], k=300
    )
    changes = []
    for sequence_number in range(900):
        key = rng.choice([7, 8, rng.randrange(60)])
        minute = rng.randrange(200)
        state = states[key + minute // minutes_per_state]
        changes.append(
            (
                key,
                DST_TRANSITION_NIGHT + timedelta(minutes=minute),
                sequence_number,
                *state,
            )
        )
    changes += changes[:50]
    assert_same_rows(
        build_periods(make_df(SCHEMA, *changes)), compute_expected_periods(changes)
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_history_is_distributed_across_tasks(spark, configure):
    configure("spark.sql.shuffle.partitions", "16")
    changes_df = spark.range(20_000).selectExpr(
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-06-01') AS at",
        "id AS serial",
        "false AS gone",
        "string(id) AS name",
        "7 AS id",
    )
    assert get_largest_task_share(build_periods(changes_df)) < 2 / 16
