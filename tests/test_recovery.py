"""Tests for backfills, data repairs and replay of archived deliveries."""

import pytest

from reelmark import Lake, schemas
from reelmark.datasets import MOVIES, RATINGS, USERS
from reelmark.operators.merge import ChangeCounts
from reelmark.plans import backlog, bronze, gold, repairs, silver, summary
from reelmark.plans.adoption import import_warehouse
from reelmark.plans.deliveries import (
    SKIPPED_RATINGS,
    load_rating_files,
    replay_deliveries,
)
from reelmark.schedule import GO_LIVE, WEEK, RunWindow
from reelmark.sources import tables
from reelmark.sources.deliveries import validate_files
from reelmark.sources.ledger import LoadLedger
from reelmark.sources.tables import MonthlyTable
from tests.support import at, broken, to_epoch_seconds, get_file_mtimes, rows_of

RUN_TIME = at("1998-06-01")
HEADERS = {
    "movies": "item_id,movie_title,release_date,IMDb_URL,primary_genre",
    "users": "user_id,age,gender,occupation,zip_code",
    "ratings": "user_id,item_id,rating,timestamp",
}


@pytest.fixture
def source(frame):
    """Build source ratings for a single movie from (user, rating, timestamp) tuples."""

    def build(*ratings):
        rows = [
            (user, 1, rating, to_epoch_seconds(ts), RUN_TIME)
            for user, rating, ts in ratings
        ]
        return frame(rows, schemas.RECEIVED_RATINGS)

    return build


@pytest.fixture
def warehouse(lake, frame):
    """Return a lake with a January fact, a February fact and the gold watermark at the latter."""
    facts_df = frame(
        [(1, 1, 1.0, at("1998-01-10")), (1, 1, 2.0, at("1998-02-10"))], schemas.RATINGS
    )
    ledger_df = frame(
        [("gold", "ratings", "1998-02-10 00:00:00", 2, RUN_TIME)], schemas.LOAD_LOG
    )
    import_warehouse(lake, ratings=facts_df, ledger=ledger_df)
    return lake


@pytest.fixture
def deliveries(frame):
    """Build manifest and line DataFrames from (delivery time, dataset, header, records) tuples."""

    def build(*files):
        manifest = [
            (n, f[1], f"{n}.csv", at(f[0]), at(f[0]), f[2]) for n, f in enumerate(files)
        ]
        records = [(n, record) for n, file in enumerate(files) for record in file[3]]
        lines = [(line_id, *record) for line_id, record in enumerate(records)]
        return frame(manifest, schemas.SOURCE_FILES), frame(lines, schemas.SOURCE_LINES)

    return build


def test_backfill_matches_sequential_runs(spark, lake, source, tmp_path):
    ratings_df = source(
        (1, 1.0, "1970-01-01"),
        (1, 2.0, "1997-09-28"),
        (1, 3.0, "1997-09-30"),
        (2, 3.0, "1997-10-01"),
        (2, 4.0, "1997-10-01"),
        (1, 5.0, "1997-10-12"),
        (1, 5.0, "1997-10-19"),
    )
    sequential_lake = Lake(spark, f"{tmp_path}/stepwise")
    for window in (
        RunWindow.initial(),
        *(RunWindow.week(GO_LIVE + n * WEEK) for n in range(3)),
    ):
        silver.load_ratings(sequential_lake, ratings_df, window, RUN_TIME)
        gold.load_ratings(sequential_lake, window, RUN_TIME)

    backlog.backfill_ratings(lake, ratings_df, GO_LIVE, GO_LIVE + 3 * WEEK, RUN_TIME)
    rerun_loads = backlog.backfill_ratings(
        lake, ratings_df, GO_LIVE, GO_LIVE + 3 * WEEK, RUN_TIME
    )
    assert [load.status for load in rerun_loads] == ["empty", "empty"]
    for table in ("silver_ratings", "gold_ratings", "ledger"):
        assert rows_of(getattr(lake, table).read()) == rows_of(
            getattr(sequential_lake, table).read()
        )


def test_catch_up_writes_ledger_entry_per_non_empty_week(warehouse, source):
    ratings_df = source(
        (2, 3.0, "1998-02-10"), (2, 3.0, "1998-02-11"), (2, 3.0, "1998-03-01")
    )
    backlog.catch_up_ratings(warehouse, ratings_df, RUN_TIME, RUN_TIME)
    assert rows_of(warehouse.ledger.read(), "period_end", "records_loaded") == [
        (None, 2),
        (at("1998-02-15"), 1),
        (at("1998-03-08"), 1),
    ]


def test_user_catch_up_tracks_ledger_entries_and_quarantined_rows_by_export(
    lake, frame
):
    first_time = at("1998-05-03")
    second_time = at("1998-05-10")
    exports = [
        (1, "30", "F", "a", "1", first_time),
        (1, "old", "F", "b", "1", second_time),
    ]
    backlog.catch_up_users(lake, frame(exports, schemas.USER_EXPORTS), RUN_TIME)
    assert rows_of(lake.ledger.read(), "period_end", "records_loaded") == [
        (first_time, 1)
    ]
    quarantined = rows_of(lake.quarantine("gold_users").read(), "exported_at", "reason")
    assert quarantined == [(second_time, "bad_age")]


@pytest.mark.parametrize("february", [[], [(2, 4.0, "1998-02-28 23:59:59")]])
def test_restate_month_preserves_other_partitions_and_ledger(
    warehouse, source, february
):
    def get_unaffected_mtimes():
        january_mtimes = get_file_mtimes(
            f"{warehouse.gold_ratings.path}/month_key=1998-01"
        )
        return january_mtimes, get_file_mtimes(warehouse.ledger.path)

    mtimes_before = get_unaffected_mtimes()
    repairs.restate_month(
        warehouse, source((3, 5.0, "1998-03-01"), *february), "1998-02"
    )
    facts = rows_of(warehouse.gold_ratings.read(), "user_id", "rating")
    assert facts == [(1, 1.0), *(rating[:2] for rating in february)]
    assert get_unaffected_mtimes() == mtimes_before


def test_corrections_are_idempotent_and_preserve_watermark(warehouse, source):
    ratings_df = source(
        (1, 5.0, "1998-02-10"), (2, 3.0, "1998-01-01"), (3, 3.0, "1998-02-11")
    )
    changes_df = repairs.apply_corrections(warehouse, ratings_df)
    assert rows_of(changes_df, "change_type", "old_rating") == [
        ("insert", None),
        ("update", 2.0),
    ]
    assert rows_of(warehouse.gold_ratings.read(), "rating") == [(1.0,), (3.0,), (5.0,)]

    mtimes_before = get_file_mtimes(warehouse.gold_ratings.path)
    assert repairs.apply_corrections(warehouse, ratings_df).isEmpty()
    assert get_file_mtimes(warehouse.gold_ratings.path) == mtimes_before
    assert warehouse.ledger.read().count() == 1


def test_summary_does_not_double_count_updated_rating(warehouse, frame):
    batch_df = frame(
        [(1, 1, 5.0, at("1998-02-10")), (2, 1, 3.0, at("1998-03-01"))], schemas.RATINGS
    )
    summary.build_summary(warehouse)
    # The refresh must not depend on month partitions unaffected by the batch.
    warehouse.gold_ratings.empty_month("1998-01")
    for _ in range(2):
        summary.upsert_and_refresh(warehouse, batch_df)
        assert rows_of(summary.read_summary(warehouse)) == [(1, 3, 3.0)]


def test_bronze_stores_latest_landed_file_unchanged(lake, deliveries):
    files_df, lines_df = deliveries(
        ("1998-04-05", "ratings", HEADERS["ratings"], ["1,1,1,1"]),
        ("1998-04-12", "ratings", HEADERS["ratings"] + ",Rating", ['2," 2",NA', ""]),
        ("1998-04-19", "ratings", HEADERS["ratings"], ["3,3,3,3"]),
        ("1998-04-19", "users", "user_id", ["3"]),
    )
    validation_results = validate_files(files_df, lines_df).orderBy("file_id").collect()
    assert [file.status for file in validation_results] == [
        "landed",
        "landed",
        "rejected",
        "rejected",
    ]
    assert validation_results[1].column_nulls == [0, 0, 1, 1, 1]
    bronze.ingest_inspected_files(lake, validation_results, lines_df)
    assert rows_of(lake.bronze("ratings").read()) == [("2", " 2", "NA", None, None)]
    assert not lake.bronze("users").exists()


def test_each_landed_file_is_written_and_failed_write_keeps_previous_snapshot(
    lake, deliveries, monkeypatch
):
    days = ("1998-04-05", "1998-04-12", "1998-04-19")
    files_df, lines_df = deliveries(
        *((day, "users", HEADERS["users"], [day]) for day in days)
    )
    original_write = tables.write_table

    def fail_last_write(df, path, file_format):
        if "_19980419" in path:
            raise OSError("storage is down")
        original_write(df, path, file_format)

    monkeypatch.setattr(tables, "write_table", fail_last_write)
    loads = bronze.ingest_inspected_files(
        lake, validate_files(files_df, lines_df).collect(), lines_df
    )
    assert [load.status for load in loads] == ["landed", "landed", "failed"]
    assert len(lake.bronze("users").history()) == 2
    assert rows_of(lake.bronze("users").read(), "user_id") == [("1998-04-12",)]


def test_reloading_older_extract_does_not_revert_correction(lake, deliveries):
    files_df, lines_df = deliveries(
        ("1998-04-05", "ratings", HEADERS["ratings"], ["1,1,5,100", "1,1,five,100"]),
        (
            "1998-04-12",
            "ratings",
            "rating,timestamp,item_id,user_id",
            ["3,100,1,1", "2,100,1,1"],
        ),
    )
    load_rating_files(lake, files_df, lines_df, RUN_TIME)
    assert rows_of(lake.ledger.read(), "records_loaded") == [(1,), (2,)]
    assert (
        load_rating_files(
            lake, files_df.where("file_id = 0"), lines_df, RUN_TIME
        ).changes
        == ChangeCounts()
    )
    assert rows_of(lake.gold_ratings.read(), "rating", "file_id") == [(2.0, 1)]
    quarantined = rows_of(
        lake.quarantine("rating_records").read(), "file_id", "csv_text", "reason"
    )
    assert quarantined == [(0, "1,1,five,100", "bad_value")]


def test_replay_retries_failures_skips_invalid_deliveries_and_catches_up(
    lake, deliveries
):
    def build_delivery(delivered_at, occupation, rated_at, **header_overrides):
        records = {
            "movies": [f"1,{occupation} Life,1990-01-01,,drama"],
            "users": [f"1,30,f,{occupation},02139"],
            "ratings": [f"1,1,4,{to_epoch_seconds(rated_at)}"],
        }
        return [
            (delivered_at, name, header, records[name])
            for name, header in (HEADERS | header_overrides).items()
        ]

    archive = deliveries(
        *build_delivery("1998-04-05 03:00", "Baker", "1998-04-01"),
        *build_delivery("1998-04-12 03:00", "Clerk", "1998-04-08", users="id,a,g,o,z"),
        *build_delivery("1998-04-19 03:00", "Diver", "1998-04-15", movies=None),
        *build_delivery("1998-04-26 03:00", "Nurse", "1998-04-22"),
    )
    with broken(MonthlyTable, "append", "gold", times=1), broken(
        LoadLedger, "append", times=1
    ):
        runs = replay_deliveries(lake, *archive)
    fact_load_statuses = [loads[-1].status for loads in runs.values()]
    assert fact_load_statuses == ["loaded", "skipped", "skipped", "loaded"]
    assert [ts.day for (ts,) in rows_of(lake.gold_ratings.read(), "rated_at")] == [
        1,
        15,
        22,
    ]
    assert rows_of(lake.gold_movies.read(), "movie_title") == [("Nurse Life",)]
    versions = rows_of(lake.gold_users.read(), "occupation", "zip_code", "valid_to")
    assert versions == [
        ("Baker", "02139", at("1998-04-19 03:00")),
        ("Diver", "02139", at("1998-04-26 03:00")),
        ("Nurse", "02139", None),
    ]


def test_replay_loads_deferred_extracts_to_gold_and_quarantines_skipped_ratings(
    lake, deliveries
):
    def build_delivery(key, delivered_at, *rating_times, **header_overrides):
        records = {
            "movies": [f"{key},Film,1990-01-01,,drama"],
            "users": [f"{key},30,f,baker,1", f"{key}0,old,f,baker,1"],
            "ratings": [f"{key},1,4,{to_epoch_seconds(ts)}" for ts in rating_times],
        }
        return [
            (delivered_at, name, header, records[name])
            for name, header in (HEADERS | header_overrides).items()
        ]

    archive = deliveries(
        *build_delivery(1, "1998-04-05 03:00", "1998-04-01", "1998-04-05 01:00"),
        *build_delivery(2, "1998-04-13 03:00", ratings=None),
        *build_delivery(3, "1998-04-19 03:00", "1998-03-01", "1998-04-15"),
    )
    runs = replay_deliveries(lake, *archive)
    assert [loads[-1].status for loads in runs.values()] == [
        "loaded",
        "skipped",
        "loaded",
    ]
    assert rows_of(lake.gold_movies.read(), "item_id") == [(1,), (2,), (3,)]
    assert rows_of(lake.gold_users.read(), "user_id") == [(1,), (2,), (3,)]
    assert rows_of(lake.quarantine("gold_users").read(), "user_id") == [
        (10,),
        (20,),
        (30,),
    ]
    skipped_ratings = rows_of(
        lake.quarantine(SKIPPED_RATINGS).read(), "user_id", "reason"
    )
    assert skipped_ratings == [(1, "past_window"), (3, "behind_mark")]


def test_conflicting_ratings_without_arrival_order_are_quarantined(warehouse, source):
    conflicting_df = source((1, 5.0, "1998-02-10"), (1, 3.0, "1998-02-10")).drop(
        "received_at"
    )
    repairs.restate_month(warehouse, conflicting_df, "1998-02")
    assert rows_of(warehouse.gold_ratings.read(), "rating") == [(1.0,), (2.0,)]
    assert rows_of(warehouse.quarantine("undecided_ratings").read(), "rating") == [
        (3.0,),
        (5.0,),
    ]


def test_purge_preserves_other_partitions_and_is_idempotent(warehouse, source):
    history_df = source((2, 4.0, "1998-02-11"))
    fact_table = warehouse.gold_ratings
    january_files = fact_table.read_months(["1998-01"]).inputFiles()
    assert repairs.purge_withdrawn(warehouse, history_df) == {"1998-02": 1}
    assert fact_table.read().inputFiles() == january_files
    mtimes_before = get_file_mtimes(warehouse.root)
    assert repairs.purge_withdrawn(warehouse, history_df) == {}
    assert get_file_mtimes(warehouse.root) == mtimes_before
