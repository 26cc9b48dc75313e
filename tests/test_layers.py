"""Tests for bronze, silver and gold jobs: writes, skipped loads and failure recovery."""

from contextlib import suppress
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.datasets import DATASETS
from reelmark.operators.merge import ChangeCounts
from reelmark.plans import bronze, gold, silver
from reelmark.plans.outcome import LoadResult, raise_on_failure, run_isolated
from reelmark.plans.policy import RunPolicy
from reelmark.plans.weekly import run_weekly
from reelmark.schedule import ALL_TIME, GO_LIVE, RunWindow
from reelmark.sources.ledger import LoadLedger
from reelmark.sources.tables import MonthlyTable, SnapshotTable
from tests.support import at, broken, to_epoch_seconds, get_file_mtimes, rows_of

WEEK = RunWindow.week(at("1998-03-29"))
RUN_TIME = WEEK.end

RAW_ROWS = {
    "movies": [
        (1, " Dust ", "5-jul-1985", None, "neo-noir"),
        (1, "Dust", "1985-07-05", "NA", "Neo-Noir"),
        (2, "NaN", "1985-07-05", None, None),
        (3, "Later", "1998-01-01", None, None),
    ],
    "users": [(1, "34.0", "f", "baker", "02139"), (None, "20", "M", "cook", "1")],
    "ratings": [
        (1, 1, 4.0, to_epoch_seconds("1998-03-29")),
        (1, 1, 4.0, to_epoch_seconds("1998-03-29")),
        (1, 2, 1.0, to_epoch_seconds("1998-03-30")),
        (1, 2, 2.0, to_epoch_seconds("1998-03-30")),
        (1, 1, 4.5, to_epoch_seconds("1998-04-01")),
        (1, 1, 5.0, to_epoch_seconds("1998-04-05")),
        (1, None, 5.0, to_epoch_seconds("1998-04-01")),
    ],
}
EXPECTED_GOLD_ROWS = [
    [(1, "Dust", at("1985-07-05"), None, "Neo-Noir", RUN_TIME, RUN_TIME)],
    [(1, "F", 34, "Baker", "02139", RUN_TIME, None, True)],
    [(1, 4.0, "1998-03"), (1, 4.5, "1998-04")],
]
EXPECTED_LEDGER_ROWS = [
    ("gold", "movies", "1985-07-05 00:00:00", 1),
    ("gold", "ratings", "1998-04-01 00:00:00", 2),
    ("gold", "users", "1", 1),
    ("silver", "movies", "1985-07-05 00:00:00", 1),
    ("silver", "ratings", "1998-04-01 00:00:00", 4),
    ("silver", "users", "1", 1),
]


@pytest.fixture
def raw(frame):
    return {
        name: frame(rows, DATASETS[name].raw_schema) for name, rows in RAW_ROWS.items()
    }


def delivered(raw, **modified_at):
    return {
        name: bronze.Source(
            df, DATASETS[name].raw_schema.names, modified_at.get(name, RUN_TIME)
        )
        for name, df in raw.items()
    }


def get_load_statuses(loads, layer):
    return {load.dataset_name: load.status for load in loads if load.layer == layer}


def read_gold_rows(lake):
    facts = rows_of(lake.gold_ratings.read(), "item_id", "rating", "month_key")
    return [rows_of(lake.gold_movies.read()), rows_of(lake.gold_users.read()), facts]


def read_ledger_rows(lake):
    return rows_of(
        lake.ledger.read(), "layer", "dataset_name", "max_value", "records_loaded"
    )


def test_missing_column_rejects_entire_delivery(lake, raw):
    with pytest.raises(bronze.MissingColumnsError, match="rating"):
        bronze.ingest_sources(
            lake, delivered({**raw, "ratings": raw["ratings"].drop("rating")})
        )
    assert not get_file_mtimes(lake.root)


def test_bronze_preserves_values_and_logs_extra_columns_and_null_counts(
    lake, raw, caplog
):
    caplog.set_level("INFO", "reelmark")
    movies_df = raw["movies"].withColumn("channel", F.lit("web"))
    bronze.ingest_sources(lake, delivered({"movies": movies_df}))
    assert rows_of(lake.bronze("movies").read()) == rows_of(movies_df)
    assert "extra columns ['channel']" in caplog.text
    assert "{'movie_title': 1, 'imdb_url': 4, 'primary_genre': 2}" in caplog.text


def test_failed_bronze_write_does_not_block_other_datasets(lake, raw):
    with broken(SnapshotTable, "replace", "source_users"):
        loads = bronze.ingest_sources(lake, delivered(raw))
    assert get_load_statuses(loads, "bronze") == {
        "movies": "landed",
        "users": "failed",
        "ratings": "landed",
    }
    with pytest.raises(OSError, match="storage is down"):
        raise_on_failure(loads)


def test_failed_step_is_retried(lake):
    outcomes = [LoadResult("gold", "users", "loaded"), None]
    steps = {"users": lambda: outcomes.pop() or 1 / 0}
    assert get_load_statuses(run_isolated(lake, "gold", steps, attempts=2), "gold") == {
        "users": "loaded"
    }


def test_stale_dataset_is_skipped_and_blocks_gold(lake, raw):
    freshness_cutoff = RUN_TIME - timedelta(days=7)
    sources = delivered(
        raw, movies=freshness_cutoff, users=freshness_cutoff - timedelta(microseconds=1)
    )
    loads = run_weekly(lake, sources, WEEK, RUN_TIME)
    assert get_load_statuses(loads, "silver") == {
        "movies": "loaded",
        "users": "stale",
        "ratings": "loaded",
    }
    assert set(get_load_statuses(loads, "gold").values()) == {"skipped"}
    assert not lake.silver_users.exists()
    assert read_ledger_rows(lake) == EXPECTED_LEDGER_ROWS[3:5]


def test_failed_dimension_load_skips_facts_and_retry_completes_run(lake, raw):
    gold.ensure_tables(lake)
    with broken(SnapshotTable, "replace", "gold/users"):
        loads = run_weekly(lake, delivered(raw), WEEK, RUN_TIME)
    assert get_load_statuses(loads, "gold") == {
        "movies": "loaded",
        "users": "failed",
        "ratings": "skipped",
    }
    assert read_ledger_rows(lake) == [
        EXPECTED_LEDGER_ROWS[0],
        *EXPECTED_LEDGER_ROWS[3:],
    ]

    raise_on_failure(run_weekly(lake, delivered(raw), WEEK, RUN_TIME))
    assert read_gold_rows(lake) == EXPECTED_GOLD_ROWS
    assert read_ledger_rows(lake) == EXPECTED_LEDGER_ROWS


def test_rerun_after_ledger_write_failure_is_idempotent(lake, raw):
    bronze.ingest_sources(lake, delivered(raw))
    with broken(LoadLedger, "append"):
        loads = silver.run_silver(lake, WEEK, RUN_TIME) + gold.run_gold(
            lake, WEEK, RUN_TIME
        )
        with suppress(OSError):
            gold.load_ratings(lake, WEEK, RUN_TIME)
    assert {load.status for load in loads} == {"failed", "skipped"}
    assert (read_gold_rows(lake), read_ledger_rows(lake)) == (EXPECTED_GOLD_ROWS, [])

    loads = raise_on_failure(run_weekly(lake, delivered(raw), WEEK, RUN_TIME))
    assert {load.changes for load in loads if load.layer == "gold"} == {ChangeCounts()}
    assert (read_gold_rows(lake), read_ledger_rows(lake)) == (
        EXPECTED_GOLD_ROWS,
        EXPECTED_LEDGER_ROWS,
    )
    assert lake.silver_ratings.read().count() == 4
    quarantined = rows_of(lake.quarantine("gold_ratings").read(), "rating", "reason")
    assert quarantined == [(1.0, "key_conflict"), (2.0, "key_conflict")]


def test_failed_write_raises_without_updating_ledger(lake, raw):
    with broken(SnapshotTable, "replace"), pytest.raises(OSError):
        silver.load_movies(lake, raw["movies"], GO_LIVE, RUN_TIME)
    with broken(MonthlyTable, "append"), pytest.raises(OSError):
        silver.load_ratings(lake, raw["ratings"], WEEK, RUN_TIME)
    assert read_ledger_rows(lake) == []


def test_empty_export_truncates_snapshot_without_ledger_entry(lake, raw):
    silver.load_users(lake, raw["users"], RUN_TIME)
    assert silver.load_users(lake, raw["users"].limit(0), RUN_TIME).status == "empty"
    assert lake.silver_users.read().isEmpty()
    assert read_ledger_rows(lake) == [EXPECTED_LEDGER_ROWS[5]]


def test_rerunning_completed_week_is_noop_despite_late_arriving_rows(lake, raw, frame):
    silver.load_ratings(lake, raw["ratings"], WEEK, RUN_TIME)
    mtimes_before = get_file_mtimes(lake.root)
    at_watermark_df = frame(
        [(9, 9, 3.0, to_epoch_seconds("1998-04-01"))], schemas.RAW_RATINGS
    )
    assert (
        silver.load_ratings(
            lake, raw["ratings"].union(at_watermark_df), WEEK, RUN_TIME
        ).status
        == "empty"
    )
    assert get_file_mtimes(lake.root) == mtimes_before


def test_only_month_partitions_with_updates_are_rewritten(lake, frame):
    february, march, april = (
        at(day) for day in ("1998-02-10", "1998-03-30", "1998-04-02")
    )
    existing_rows = [(1, 1, 1.0, rated_at) for rated_at in (february, march, april)]
    lake.gold_ratings.append(frame(existing_rows, schemas.RATINGS))
    batch_rows = [
        (1, 1, 2.0, march),
        (1, 1, 1.0, april),
        (2, 1, 3.0, april),
        (3, 1, None, april),
    ]
    lake.silver_ratings.append(frame(batch_rows, schemas.RATINGS))
    files_before = set(lake.gold_ratings.read().inputFiles())

    load = gold.load_ratings(lake, WEEK, RUN_TIME)
    assert (load.records_loaded, load.changes) == (
        3,
        ChangeCounts(inserted=1, updated=1),
    )
    replaced_files = files_before - set(lake.gold_ratings.read().inputFiles())
    assert replaced_files and all(
        "month_key=1998-03" in path for path in replaced_files
    )
    assert rows_of(lake.gold_ratings.read(), "rating") == [
        (1.0,),
        (1.0,),
        (2.0,),
        (3.0,),
    ]


def test_update_rewrites_only_files_from_affected_load(lake, frame):
    fact_table = lake.gold_ratings
    march = at("1998-03-30")
    fact_table.append(frame([(2, 1, 1.0, march)], schemas.RATINGS))
    unaffected_files = set(fact_table.read().inputFiles())
    fact_table.append(frame([(1, 1, 1.0, march), (3, 1, 3.0, march)], schemas.RATINGS))
    lake.silver_ratings.append(frame([(1, 1, 2.0, march)], schemas.RATINGS))
    gold.load_ratings(lake, WEEK, RUN_TIME)
    assert rows_of(fact_table.read(), "user_id", "rating") == [
        (1, 2.0),
        (2, 1.0),
        (3, 3.0),
    ]
    assert unaffected_files < set(fact_table.read().inputFiles())


def test_loads_week_within_single_month(lake, frame):
    lake.silver_ratings.append(frame([(1, 1, 1.0, at("1997-10-06"))], schemas.RATINGS))
    assert (
        gold.load_ratings(
            lake, RunWindow.week(at("1997-10-05")), RUN_TIME
        ).records_loaded
        == 1
    )
    assert gold.load_ratings(lake, WEEK, RUN_TIME).status == "empty"


def test_initial_load_uses_custom_go_live_date(lake, raw):
    window = RunWindow.initial(go_live=at("1998-04-01"))
    raise_on_failure(run_weekly(lake, delivered(raw), window, RUN_TIME))
    movies, _, facts = read_gold_rows(lake)
    assert ([movie[1] for movie in movies], facts) == (
        ["Dust", "Later"],
        EXPECTED_GOLD_ROWS[2],
    )


def test_path_ingestion_preserves_values_and_silver_quarantines_invalid_rows(
    lake, tmp_path
):
    max_long = 2**63 - 1
    epoch = to_epoch_seconds("1998-03-30")
    (tmp_path / "users.csv").write_text(
        f'user_id,age,gender,occupation,zip_code\n{max_long},NA,f,"night\nnurse",\nx7,None,m,cook,01\n'
    )
    (tmp_path / "ratings.csv").write_text(
        f'user_id,item_id,rating,timestamp,note\n{max_long},-1,4,{epoch},"so\nso"\n1,1,good,{epoch},\n'
    )
    paths = {name: f"{tmp_path}/{name}.csv" for name in ("users", "ratings")}
    raise_on_failure(
        bronze.ingest_paths(lake, paths) + silver.run_silver(lake, WEEK, RUN_TIME)
    )

    invalid_row = ("x7", "None", "m", "cook", "01")
    bronze_rows = rows_of(lake.bronze("users").read().drop(schemas.ORIGIN_COLUMN))
    assert bronze_rows == [(str(max_long), "NA", "f", "night\nnurse", ""), invalid_row]
    assert rows_of(lake.silver_users.read()) == [
        (max_long, None, "F", "Night\nNurse", None)
    ]
    ratings = rows_of(lake.silver_ratings.read(), "user_id", "item_id", "note")
    assert ratings == [(max_long, -1, "so\nso")]
    assert rows_of(lake.quarantine("silver_users").read())[0][:-1] == (
        *invalid_row,
        "missing_id",
    )
    assert rows_of(lake.quarantine("silver_ratings").read(), "rating") == [("good",)]


def test_date_formats_are_configurable_via_run_policy(lake, frame):
    export_df = frame([(1, "Dust", "06/30/1993", None, None)], schemas.RAW_MOVIES)
    load = silver.load_dataset(lake, "movies", export_df, WEEK, RUN_TIME)
    assert (load.status, load.rows_quarantined) == ("empty", 1)
    silver.load_dataset(
        lake,
        "movies",
        export_df,
        WEEK,
        RUN_TIME,
        RunPolicy(date_formats=("MM/dd/yyyy",)),
    )
    assert rows_of(lake.silver_movies.read(), "release_date") == [(at("1993-06-30"),)]
    with pytest.raises(ValueError, match="not 'YY'"):
        RunPolicy(date_formats=("d.M.YY",))


def test_extra_columns_are_preserved_in_silver_and_excluded_from_gold(lake, raw):
    users_df = raw["users"].withColumn("Channel", F.explode(F.lit(["web", "app"])))
    silver.load_users(lake, users_df, RUN_TIME)
    assert rows_of(lake.silver_users.read(), "user_id", "channel") == [
        (1, "app"),
        (1, "web"),
    ]
    assert gold.load_users(lake, RUN_TIME).changes == ChangeCounts(inserted=1)

    silver.load_ratings(lake, raw["ratings"], ALL_TIME, RUN_TIME)
    mtimes_before = get_file_mtimes(lake.silver_ratings.path)
    batch_df = raw["ratings"].where("rating = 5")
    silver.load_ratings(
        lake,
        batch_df.withColumn("a.b", F.explode(F.lit(["x", "NA"]))),
        ALL_TIME,
        RUN_TIME,
    )
    original_rows = [(rating, None) for rating in (1.0, 2.0, 4.0, 4.5, 5.0)]
    assert rows_of(lake.silver_ratings.read(), "rating", "a.b") == [
        *original_rows,
        (5.0, "x"),
    ]
    assert get_file_mtimes(lake.silver_ratings.path).items() > mtimes_before.items()
