"""Test that the approximate reports stay within their error bounds."""

import pytest

from reelmark import schemas
from reelmark.plans.reach import upsert_sketches
from reelmark.queries import analytics, quality
from reelmark.queries.shared_sql import VALID_RATINGS, start_of_week
from reelmark.reports.audience import estimate_reach
from reelmark.reports.sources import profile_keys
from tests.support import at, rows_of, run_sql


@pytest.fixture(params=["sf0.1", "made-up-1"])
def folder(request, table_folder):
    return table_folder(request.param)


def roughly(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_weekly_reach(spark, folder):
    exact_sql = f"""
        WITH active AS (SELECT {start_of_week("rated_at")} AS week, user_id FROM stored_ratings)
        SELECT w.week, count(*) FILTER (a.week = w.week),
               count(DISTINCT user_id) FILTER (a.week = w.week),
               count(DISTINCT user_id) FILTER (a.week >= w.week - 21), count(DISTINCT user_id)
        FROM (SELECT DISTINCT week FROM active) w JOIN active a ON a.week <= w.week GROUP BY ALL"""
    expected = [
        (*row[:2], *map(roughly, row[2:]))
        for row in rows_of(run_sql(folder, exact_sql))
    ]
    assert rows_of(analytics.approx_weekly_reach(spark, folder)) == expected


def test_incremental_load_upserts_stored_sketches(lake, frame):
    def make_ratings(day, user_ids):
        return frame(
            [(user_id, 1, 3.0, at(day)) for user_id in user_ids], schemas.RATINGS
        )

    upsert_sketches(lake, make_ratings("1998-03-01", [1, 2]))
    upsert_sketches(lake, make_ratings("1998-03-29", [9]))
    sketches_df = upsert_sketches(lake, make_ratings("1998-03-29", [2, 3, 4]))
    assert [row[1:] for row in rows_of(estimate_reach(sketches_df))] == [
        (2, 2, 2, 2),
        (3, 3, 3, 4),
    ]


def test_arrival_delays(spark, folder):
    exact_sql = f"""
        SELECT strftime(received_at, '%Y-%m'), list(floor(epoch(received_at - rated_at)))
        FROM {VALID_RATINGS} GROUP BY ALL"""
    delays_by_month = dict(rows_of(run_sql(folder, exact_sql)))
    estimates = rows_of(quality.approx_arrival_delays(spark, folder))
    assert [month for month, *_ in estimates] == list(delays_by_month)
    for month, count, *percentiles, max_delay in estimates:
        delays = sorted(delays_by_month[month])
        assert (count, max_delay) == (len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_source_profile(spark, folder):
    profile = rows_of(quality.approx_source_profile(spark, folder))
    assert len(profile) == 3
    for column, count, distinct_count, hot_value, hot_count in profile:
        exact_sql = f"SELECT {column}, count(*) FROM raw_ratings WHERE {column} NOT NULL GROUP BY ALL"
        counts = dict(rows_of(run_sql(folder, exact_sql)))
        max_count = max(counts.values())
        assert (count, distinct_count) == (sum(counts.values()), roughly(len(counts)))
        if hot_value is None:
            assert max_count < 0.02 * count and hot_count is None
        else:
            assert max_count >= 0.01 * count
            assert (max_count, hot_count) == (
                pytest.approx(counts[hot_value], abs=count / 200),
            ) * 2


def test_nulls_are_not_reported_as_hot_values(frame):
    df = frame(
        [(None, None)] * 500 + [(n, None) for n in range(200)], "a bigint, b bigint"
    )
    expected = [("a", 200, 200, None, None), ("b", 0, 0, None, None)]
    assert rows_of(profile_keys(df, ["a", "b"])) == expected
