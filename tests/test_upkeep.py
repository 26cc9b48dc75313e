"""Test rollback, maintenance and user history repair, including recovery from interruptions."""

import shutil

import pytest

from reelmark import schemas
from reelmark.plans import gold, silver
from reelmark.plans.adoption import import_warehouse
from reelmark.plans.maintenance import MaintenanceResult, maintain
from reelmark.plans.outcome import raise_on_failure
from reelmark.plans.repairs import repair_user_history
from reelmark.plans.rollback import RollbackError, roll_back_gold
from reelmark.queries import upkeep
from reelmark.reports.dimensions import audit_scd2_history
from reelmark.reports.lake import diff_gold_tables
from reelmark.schedule import WEEK, RunWindow
from reelmark.sources.ledger import LoadLedger
from reelmark.sources.tables import MonthlyTable, SnapshotTable
from tests.support import at, broken, get_file_mtimes, rows_of, run_sql

WINDOW = RunWindow.week(at("1998-03-29"))
RUN = WINDOW.end
JANUARY = at("1998-01-01")
MARCH = at("1998-03-30")
APRIL = at("1998-04-02")


def state(lake):
    tables = (lake.gold_movies, lake.gold_users, lake.gold_ratings)
    return [
        *(rows_of(table.read()) for table in tables),
        lake.ledger.mark("gold", "ratings"),
    ]


def load_users(lake, frame, run_time, user_id=1):
    export = frame([(user_id, "30", "F", "cook", "1")], schemas.RAW_USERS)
    silver.load_users(lake, export, run_time)


@pytest.fixture
def start(lake, frame):
    """Run a gold load that changes all three tables and return their pre-load state."""
    import_warehouse(
        lake,
        movies=frame([(1, "Old", None, None, None)], schemas.MOVIES),
        users=frame(
            [(1, "F", 30, "Baker", "1", JANUARY, None, True)], schemas.USER_VERSIONS
        ),
        ratings=frame([(1, 1, 1.0, JANUARY), (1, 1, 1.0, MARCH)], schemas.RATINGS),
        silver_ratings=frame([(1, 1, 2.0, MARCH), (1, 1, 3.0, APRIL)], schemas.RATINGS),
        ledger=frame(
            [("gold", "ratings", "1998-01-01 00:00:00", 1, JANUARY)], schemas.LOAD_LOG
        ),
    )
    lake.silver_movies.replace(frame([(1, "New", JANUARY, None, None)], schemas.MOVIES))
    load_users(lake, frame, RUN)
    initial_state = state(lake)
    raise_on_failure(gold.run_gold(lake, WINDOW, RUN))
    return initial_state


def test_rollback_is_resumable_idempotent_and_non_destructive(lake, start):
    loaded_state = state(lake)
    mtimes_before = get_file_mtimes(lake.root)
    assert all(after != before for after, before in zip(loaded_state, start))
    for step in (
        (LoadLedger, "append"),
        (MonthlyTable, "restore"),
        (SnapshotTable, "replace", "users"),
    ):
        with broken(*step), pytest.raises(OSError):
            roll_back_gold(lake, RUN)
    roll_back_gold(lake, RUN)
    assert state(lake) == start
    assert get_file_mtimes(lake.root).items() > mtimes_before.items()

    mtimes_before = get_file_mtimes(lake.root)
    roll_back_gold(lake, RUN)
    assert get_file_mtimes(lake.root) == mtimes_before

    for _ in range(2):
        raise_on_failure(gold.run_gold(lake, WINDOW, RUN))
        assert state(lake) == loaded_state
        roll_back_gold(lake, RUN)
        assert state(lake) == start


def test_gold_diff_handles_null_keys_duplicates_and_unmatched_days(lake, frame):
    def get_diff_counts(baseline_rows):
        baseline = {"movies": lake.gold_movies.read(), "users": lake.gold_users.read()}
        diff = diff_gold_tables(
            lake, baseline | {"ratings": frame(baseline_rows, schemas.RATINGS)}
        )
        return diff.where("dataset_name = 'ratings'").first()[1:5]

    unchanged_rows = [
        (1, 1, float("nan"), JANUARY),
        (2, 1, None, JANUARY),
        (2, 1, None, JANUARY),
    ]
    null_key_rows = [(None, 1, 1.0, MARCH), (1, 1, 1.0, None)]
    assert get_diff_counts([]) == (0, 0, 0, 0)
    lake.gold_ratings.append(
        frame([*unchanged_rows, *null_key_rows, (3, 1, 1.0, APRIL)], schemas.RATINGS)
    )
    assert get_diff_counts(
        [*unchanged_rows, *null_key_rows, (3, 1, 1.0, at("1997-05-05"))]
    ) == (6, 3, 3, 0)
    assert get_diff_counts([]) == (6, 6, 0, 0)


def test_rollback_rejects_conflicts_and_preserves_later_writes_to_other_months(
    lake, frame, start
):
    fact_table = lake.gold_ratings
    march_contents = fact_table.contents().months["1998-03"]
    fact_table.append(
        frame([(2, 1, 4.0, JANUARY), (2, 1, 4.0, MARCH)], schemas.RATINGS)
    )
    with pytest.raises(RollbackError, match="1998-03"):
        roll_back_gold(lake, RUN)
    fact_table.restore({"1998-03": march_contents})
    roll_back_gold(lake, RUN)
    assert rows_of(fact_table.read(), "rating") == [(1.0,), (1.0,), (4.0,)]


def test_maintenance_preserves_data_and_is_idempotent(lake, frame, start):
    lake.gold_ratings.append(frame([(2, 1, 4.0, JANUARY)], schemas.RATINGS))
    gold_state = state(lake)
    ledger_entries = rows_of(lake.ledger.read())
    with broken(MonthlyTable, "_commit"), pytest.raises(OSError):
        maintain(lake, keep=1, expire=shutil.rmtree)
    assert (state(lake), rows_of(lake.ledger.read())) == (gold_state, ledger_entries)

    assert maintain(lake, keep=1, expire=shutil.rmtree).expired
    assert (state(lake), rows_of(lake.ledger.read())) == (gold_state, ledger_entries)
    for table, file_count in (
        (lake.gold_ratings, 3),
        (lake.ledger, 2),
        (lake.gold_users, 1),
    ):
        assert (
            sum(name.endswith(".parquet") for name in get_file_mtimes(table.path))
            == file_count
        )

    mtimes_before = get_file_mtimes(lake.root)
    assert maintain(lake, keep=1, expire=shutil.rmtree) == MaintenanceResult([], [])
    assert get_file_mtimes(lake.root) == mtimes_before
    with pytest.raises(RollbackError, match="expired: .*users"):
        roll_back_gold(lake, RUN)


def test_large_partition_is_compacted_to_target_file_size(spark, lake):
    for batch_id in range(8):
        df = spark.range(5000).selectExpr(f"xxhash64(id, {batch_id}) AS user_id")
        lake.gold_ratings.append(
            df.selectExpr("*", "timestamp_ntz'1998-01-01' AS rated_at")
        )
    assert maintain(lake, file_bytes=128 << 10).compacted
    assert 1 < len(lake.gold_ratings.read().inputFiles()) <= 4
    assert lake.gold_ratings.read().count() == 40_000
    assert not maintain(lake, file_bytes=128 << 10).compacted


def test_silver_snapshots_are_retained_until_merged_into_gold(lake, frame):
    for week in range(3):
        load_users(lake, frame, RUN + week * WEEK, user_id=week)
    maintain(lake, keep=1, expire=shutil.rmtree)
    assert gold.load_users(lake, RUN + 2 * WEEK).records_loaded == 3
    maintain(lake, keep=1, expire=shutil.rmtree)
    assert len(lake.silver_users.history()) == 1


@pytest.mark.parametrize("tables", ["sf0.001", "made-up-1"])
def test_maintenance_query_preserves_rows_and_compacts_files(
    spark, table_folder, tables
):
    versions_sql = """SELECT '{0}s', (row_number() OVER (ORDER BY exported_at))::VARCHAR,
        exported_at = max(exported_at) OVER (), count(*), 1 FROM {0}_exports GROUP BY exported_at"""
    expected_sql = f"""
        SELECT 'ratings', strftime(rated_at, '%Y-%m') AS part, true, count(*),
            count(DISTINCT rated_at::DATE - dayofweek(rated_at)::INT)
        FROM stored_ratings GROUP BY part
        UNION ALL SELECT 'ledger', layer, true, count(*), count(DISTINCT processing_time::DATE)
        FROM load_ledger GROUP BY layer
        UNION ALL {versions_sql.format("movie")} UNION ALL {versions_sql.format("user")}"""
    expected = rows_of(run_sql(table_folder(tables), expected_sql))
    actual = rows_of(upkeep.lake_maintenance(spark, table_folder(tables)))
    for row, (table, part, retained, row_count, min_files) in zip(
        actual, expected, strict=True
    ):
        assert row[:5] == (
            table,
            part,
            "kept" if retained else "expired",
            row_count,
            row_count * retained,
        )
        assert row[5] >= min_files
        assert row[6] == retained


def test_user_history_repair_is_idempotent(lake, frame):
    periods = [(JANUARY, None, True), (MARCH, MARCH, True), (APRIL, RUN, False)]
    versions = [(1, "F", 30, "", None, *period) for period in periods]
    lake.gold_users.replace(frame(versions, schemas.USER_VERSIONS))
    assert rows_of(repair_user_history(lake), "was_repaired") == [(True,)] * 3
    assert audit_scd2_history(lake.gold_users.read(), "user_id").isEmpty()
    assert rows_of(repair_user_history(lake), "was_repaired") == [(False,)] * 3
