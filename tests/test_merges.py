"""Test merge operators against reference implementations that apply exports sequentially."""

import random
from datetime import datetime

import pytest

from reelmark.operators.merge import (
    CHANGE,
    ChangeCounts,
    change_count_aggregates,
    merge_type1,
    merge_type2,
    upsert,
    classify_upsert_changes,
)
from reelmark.runtime.scratch import Scratch
from tests.support import sort_rows, rows_of

DAYS = [datetime(2000, 1, day) for day in range(1, 9)]
OLD, NOW = DAYS[0], DAYS[1]
TIME = "timestamp_ntz"

EXPORTS_SCHEMA = f"k int, job string, age int, exported_at {TIME}"
DIMENSION_SCHEMA = f"k int, job string, age int, last_updated {TIME}, last_seen {TIME}"
HISTORY_SCHEMA = f"k int, job string, age int, valid_from {TIME}, valid_to {TIME}, is_current boolean"


def random_values(rng):
    return rng.choice(["a", "b", "", None]), rng.choice([1, 1, None])


def random_exports(rng):
    key_days = [
        (key, day) for day in DAYS[2:] for key in range(300) if rng.random() < 0.6
    ]
    return [(key, *random_values(rng), day) for key, day in key_days]


def reference_scd1_merge(dimension, exports):
    rows = {row[0]: row for row in dimension}
    for key, job, age, day in exports:
        unchanged = key in rows and rows[key][1:3] == (job, age)
        rows[key] = (key, job, age, rows[key][3] if unchanged else day, day)
    return sort_rows(rows.values())


def reference_scd2_merge(history, exports):
    versions = [list(version) for version in history]
    for key, job, age, day in exports:
        key_versions = [version for version in versions if version[0] == key]
        if any(version[3] >= day for version in key_versions):
            continue
        for version in key_versions:
            if version[5] and (version[1] or "") != (job or ""):
                version[4:] = day, False
        if not any(version[5] for version in key_versions):
            versions.append([key, job, age, day, None, True])
    return sort_rows(map(tuple, versions))


def test_scd1_backlog_merge_matches_sequential_merges(frame):
    rng = random.Random(1)
    dimension = [(key, *random_values(rng), None, None) for key in range(100, 400)]
    exports = random_exports(rng)
    merged_df = merge_type1(
        frame(dimension, DIMENSION_SCHEMA), frame(exports, EXPORTS_SCHEMA), ["k"]
    )
    assert rows_of(merged_df.drop(CHANGE)) == reference_scd1_merge(dimension, exports)


def test_scd1_overwrites_with_null_and_ignores_older_exports(frame):
    dimension_df = frame(
        [(1, "a", 1, OLD, OLD), (2, "a", 1, OLD, DAYS[5])], DIMENSION_SCHEMA
    )
    exports_df = frame(
        [(1, None, None, NOW), (2, "b", 2, NOW), (3, "c", 3, NOW)], EXPORTS_SCHEMA
    )
    assert rows_of(merge_type1(dimension_df, exports_df, ["k"])) == [
        (1, None, None, NOW, NOW, "update"),
        (2, "a", 1, OLD, DAYS[5], None),
        (3, "c", 3, NOW, NOW, "insert"),
    ]


def test_scd2_backlog_merge_on_inconsistent_history_matches_reference_and_is_idempotent(
    frame,
):
    rng = random.Random(2)
    history = [
        (
            key,
            *random_values(rng),
            valid_from,
            rng.choice([None, NOW]),
            rng.random() < 0.6,
        )
        for key in range(50, 350)
        for valid_from in rng.sample(DAYS[:5], rng.randrange(4))
    ]
    exports = random_exports(rng)
    expected = reference_scd2_merge(history, exports)
    for initial_rows in (history, expected):
        history = frame(initial_rows, HISTORY_SCHEMA)
        batch_df = frame(exports, EXPORTS_SCHEMA)
        merged_df = merge_type2(
            history, batch_df, ["k"], ["job"], Scratch(history.sparkSession)
        )
        assert rows_of(merged_df.drop(CHANGE)) == expected


@pytest.mark.parametrize(
    ("export", "tracked", "expected"),
    [
        pytest.param((1, None, 30), ["job"], ChangeCounts(), id="equal"),
        pytest.param((1, "", 30), ["job"], ChangeCounts(), id="empty-equals-null"),
        pytest.param((1, None, 31), ["job"], ChangeCounts(), id="untracked-change"),
        pytest.param(
            (1, None, None), ["job", "age"], ChangeCounts(1, 1), id="number-to-null"
        ),
        pytest.param((1, "a", 30), ["job"], ChangeCounts(1, 1), id="tracked-change"),
        pytest.param(
            (2, "a", 30), ["job"], ChangeCounts(1, 0), id="new-key-and-absent-key"
        ),
    ],
)
def test_scd2_inserts_version_only_for_new_keys_or_tracked_changes(
    frame, export, tracked, expected
):
    history_df = frame([(1, None, 30, OLD, None, True)], HISTORY_SCHEMA)
    batch_df = frame([(*export, NOW)], EXPORTS_SCHEMA)
    merged_df = merge_type2(
        history_df, batch_df, ["k"], tracked, Scratch(history_df.sparkSession)
    )
    assert ChangeCounts(*merged_df.agg(*change_count_aggregates()).first()) == expected


def test_upsert_flags_only_new_or_changed_rows(frame):
    target_df = frame([(1, 3.0), (2, None), (3, 3.0), (4, 3.0)], "k int, v double")
    batch_df = frame([(1, 3.0), (2, 1.0), (3, 2.0), (5, 5.0)], "k int, v double")

    changes_df = classify_upsert_changes(target_df, batch_df, ["k"], ["v"])
    assert rows_of(changes_df, "k", CHANGE) == [
        (1, None),
        (2, "update"),
        (3, "update"),
        (5, "insert"),
    ]
    expected = [(1, 3.0), (2, 1.0), (3, 2.0), (4, 3.0), (5, 5.0)]
    assert rows_of(upsert(target_df, batch_df, ["k"])) == expected
