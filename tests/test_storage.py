"""Test files, lake tables, scratch directories and the database. Edge-case strings are synthetic."""

import csv
import os
import random
import uuid
from datetime import timezone
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.functions.text import MISSING_TOKENS
from reelmark.operators.incremental import BatchStats
from reelmark.runtime import filesystem
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import session_settings
from reelmark.schedule import RunWindow
from reelmark.sources.csv_files import read_csv
from reelmark.sources.files import last_modified, read_sources, read_table, write_table
from reelmark.sources.tables import SnapshotTable
from tests.support import at, get_file_mtimes, get_physical_plan, rows_of

FEBRUARY_RATING = (1, 1, 2.0, at("1998-02-28 23:59:59.999999"))
MARCH_RATING = (1, 1, 3.0, at("1998-03-30"))
APRIL_RATING = (1, 1, 4.0, at("1998-04-01"))


def test_csv_columns_are_read_by_name_as_strings(spark, tmp_path):
    (tmp_path / "users.csv").write_bytes(
        b'zip,id,job\r\n02139,1,"a, ""b""\nc"\r\nNA,2\r\n'
    )
    schema = schemas.columns(id=schemas.INT, zip=schemas.TEXT, job=schemas.TEXT)
    df = read_table(spark, f"{tmp_path}/users.csv", schema)
    assert rows_of(df) == [(1, "02139", 'a, "b"\nc'), (2, None, None)]


@pytest.mark.parametrize("first", ["1,2", '1,"two\nlines"'])
@pytest.mark.parametrize("record", ['3,"4",5', '"3,4', '"3"x,4'])
def test_malformed_csv_records_raise_error(spark, tmp_path, record, first):
    (tmp_path / "bad.csv").write_text(f"a,b\n{first}\n{record}\n5,6\n")
    with pytest.raises(Exception, match="malformed record"):
        read_table(spark, f"{tmp_path}/bad.csv").count()


@pytest.mark.parametrize("alphabet", ['a,"é ', 'a,"é\r\n'])
def test_parallel_csv_read_preserves_record_order(spark, tmp_path, alphabet):
    rng = random.Random(0)
    lengths = [rng.randrange(12) for _ in range(3000)]
    texts = (
        "".join(rng.choices(alphabet, k=length)) for length in [*lengths, 30_000, 1]
    )
    rows = [(str(n), text) for n, text in enumerate(texts)]
    with open(tmp_path / "users.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("n", "text"), *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(spark, f"{tmp_path}/users.csv")
        actual_rows = df.orderBy(schemas.ORIGIN_COLUMN).collect()
    assert [(row.n, row.text) for row in actual_rows] == rows
    assert len({row[schemas.ORIGIN_COLUMN].block for row in actual_rows}) > 8


def test_csv_allows_record_equal_to_header_but_rejects_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\na,b\n")
    assert rows_of(read_table(spark, str(tmp_path))) == [("1", "2"), ("a", "b")]
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="another header"):
        read_table(spark, str(tmp_path)).count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_allows_short_records_and_blank_lines(spark, tmp_path, line_end):
    lines = ["a,b,c", *['1,"two, ""too"""', ""] * 100_000]
    (tmp_path / "short.csv").write_bytes(line_end.join(lines).encode())
    counts = read_table(spark, f"{tmp_path}/short.csv").groupBy("a", "b", "c").count()
    assert rows_of(counts) == [("1", 'two, "too"', None, 100_000)]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_snapshots_round_trip_arbitrary_strings(spark, frame, tmp_path, file_format):
    rng, alphabet = random.Random(0), " \t,\"\\\r\n#'\0\ufeff\x85 a夜🎬"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)]
    texts += [*MISSING_TOKENS, None, "x" * 100_000]
    rows = [(n, text, text) for n, text in enumerate(texts)]
    table = SnapshotTable(spark, f"{tmp_path}/table.{file_format}")
    written = table.replace(
        frame([(None, None, None), *rows], "n bigint, a string, b string")
    )
    if file_format == "csv":
        rows = [
            (n, None, None) if a in MISSING_TOKENS else (n, a, b) for n, a, b in rows
        ]
    assert rows_of(written) == [(None, None, None), *rows]


def test_write_table_rejects_existing_path(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_unreadable_source_does_not_block_other_sources(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n")
    (tmp_path / "empty.csv").touch()
    paths = {name: f"{tmp_path}/{name}.csv" for name in ("absent", "empty", "a")}
    dfs, failures = read_sources(spark, paths)
    assert (list(dfs), list(failures)) == (["a"], ["absent", "empty"])


def test_last_modified_returns_latest_file_mtime_in_utc(spark, tmp_path):
    for name, modified_at in (
        ("old", at("1998-04-01")),
        ("new", at("1998-04-05 02:30")),
    ):
        (tmp_path / name).write_text("x")
        os.utime(
            tmp_path / name, (0, modified_at.replace(tzinfo=timezone.utc).timestamp())
        )
    assert last_modified(spark, str(tmp_path)) == at("1998-04-05 02:30")


def test_failed_replace_leaves_previous_snapshot_readable(spark, lake):
    table = lake.mart("numbers")
    table.replace(spark.range(2), label="first")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().where(F.assert_true(F.col("id") < 1, "disk full").isNull())
        )
    assert (rows_of(table.read()), table.label(), table.superseded()) == (
        [(0,), (1,)],
        "first",
        [],
    )

    table.replace(table.read().where("id = 1"))
    assert (rows_of(table.read()), table.label()) == ([(1,)], None)
    assert table.superseded()[0].endswith("_first")


def test_missing_tables_with_known_schema_read_as_empty(lake):
    assert lake.ledger.read().columns == schemas.LEDGER.names
    for table in (lake.ledger, lake.gold_users, lake.gold_ratings):
        assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        lake.bronze("ratings").read()


def test_corrupt_ledger_is_not_treated_as_missing(lake):
    Path(lake.ledger.folder()).mkdir(parents=True)
    Path(lake.ledger.folder(), "entries.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lake.ledger.mark("gold", "ratings")


def test_ledger_append_preserves_existing_entries(lake):
    for day in ("1998-03-08", "1998-03-01"):
        lake.ledger.append(
            "gold", "ratings", [BatchStats(None, at(day), 5)], at(day), day
        )
    assert lake.ledger.read().count() == 2
    assert lake.ledger.mark("gold", "ratings") == at("1998-03-08")
    assert lake.ledger.has_load("gold", "ratings", "1998-03-01")
    assert not lake.ledger.has_load("silver", "ratings", "1998-03-01")


def test_bronze_prevents_path_traversal_in_dataset_names(lake):
    assert Path(lake.bronze("../../x").path).parent == Path(lake.root, "bronze")


def test_month_partitions_are_replaced_and_truncated_independently(frame, lake):
    table = lake.silver_ratings
    table.append(frame([FEBRUARY_RATING, MARCH_RATING, APRIL_RATING], schemas.RATINGS))
    assert table.months() == ["1998-02", "1998-03", "1998-04"]
    february_mtimes = get_file_mtimes(f"{table.path}/month_key=1998-02")

    table.replace_months(
        table.read_months(["1998-03", "2000-01"]).withColumn("rating", F.lit(5.0))
    )
    table.empty_month("1998-04")
    assert rows_of(table.read(), "month_key", "rating") == [
        ("1998-02", 2.0),
        ("1998-03", 5.0),
    ]
    assert get_file_mtimes(f"{table.path}/month_key=1998-02") == february_mtimes


def test_interrupted_partition_overwrite_loses_no_data(frame, lake, monkeypatch):
    table = lake.silver_ratings
    table.append(frame([FEBRUARY_RATING, MARCH_RATING], schemas.RATINGS))
    mtimes_before = get_file_mtimes(table.path)
    updated = table.read().withColumn("rating", F.lit(5.0))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "move", Mock(side_effect=OSError("stopped")))
        table.replace_months(updated)
    assert rows_of(table.read(), "rating") == [(2.0,), (3.0,)]

    table.replace_months(updated)
    assert rows_of(table.read(), "rating") == [(5.0,), (5.0,)]
    assert get_file_mtimes(table.path).items() > mtimes_before.items()
    assert len(table.superseded()) == 4


def test_append_does_not_commit_orphan_files_from_aborted_write(frame, lake):
    table = lake.silver_ratings
    batch = frame([MARCH_RATING], schemas.RATINGS)
    batch.write.parquet(
        f"{table.path}/_temporary/0/task_1_0000_m_000000/month_key=1998-03"
    )
    table.append(batch)
    assert table.read().count() == 1


def test_weekly_read_prunes_month_partitions(frame, lake, capsys):
    table = lake.silver_ratings
    table.append(frame([FEBRUARY_RATING, MARCH_RATING, APRIL_RATING], schemas.RATINGS))
    (february_file,) = Path(table.path).glob("month_key=1998-02/*/*.parquet")
    february_file.write_text("not Parquet")
    weekly_ratings = table.read_span(RunWindow.week(at("1998-03-29")).span())
    assert rows_of(weekly_ratings.drop("month_key")) == [MARCH_RATING, APRIL_RATING]
    assert "GreaterThanOrEqual(rated_at,1998-03-29" in get_physical_plan(
        weekly_ratings, capsys
    )


def test_quarantine_preserves_duplicates_and_is_idempotent_on_retry(frame, lake):
    table = lake.quarantine("rows")
    table.add(frame([(1,), (None,)], "n int"), "first")
    table.add(frame([(1,), (1,), (None,)], "n int"), "first")
    table.add(frame([(1,)], "n int"), "second")
    assert rows_of(table.read()) == [
        (None, "first"),
        (1, "first"),
        (1, "first"),
        (1, "second"),
    ]


def test_scratch_cleans_up_only_its_own_directory(spark):
    external_df = Scratch(spark).stage(spark.range(3))
    with Scratch(spark) as scratch:
        matched, unmatched = scratch.split(external_df, F.nullif("id", F.lit(1)) < 2)
        assert (rows_of(matched), rows_of(unmatched)) == ([(0,)], [(1,), (2,)])
        folder = Path(scratch.new_path()).parent
        assert folder.is_dir()
        for external_path in (
            str(folder.parent),
            f"{folder}/../other",
            f"{folder}-other",
        ):
            with pytest.raises(ValueError, match="not part of"):
                scratch.discard(external_path)
    assert not folder.exists()
    assert external_df.count() == 3


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Scratch(cluster_session)
