"""Test streaming jobs against failures, restarts and out-of-order data."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from reelmark import schemas
from reelmark.plans import gold
from reelmark.schedule import RunWindow
from reelmark.sources.ledger import LoadLedger
from reelmark.sources.tables import MonthlyTable, QuarantineTable, SnapshotTable
from reelmark.streaming import dimensions, lateness, ratings, totals
from reelmark.streaming.runner import CheckpointedStream, read_parquet_stream
from tests.support import at, broken, to_epoch_seconds, get_file_mtimes, rows_of


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Append rows to the input directory, then run a job from its checkpoint to completion."""

    def run_stream(job, *rows, schema=schemas.RECEIVED_RATINGS, max_files=None):
        if rows:
            writer = frame(rows, schema).write.option("maxRecordsPerFile", 1)
            writer.mode("append").parquet(f"{tmp_path}/inbox")
        stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", schema, max_files)
        job(CheckpointedStream(stream_df, f"{tmp_path}/checkpoint")).awaitTermination()

    return run_stream


def rating(value, rated="1998-03-02", received="1998-03-03"):
    return 1, 1, value, to_epoch_seconds(rated), at(received)


def test_silver_recovers_from_ledger_failure_and_logs_batch_once(lake, deliver):
    job = partial(ratings.stream_to_silver, lake)
    with broken(LoadLedger, "append"), pytest.raises(StreamingQueryException):
        deliver(job, rating(4.0), rating(None))
    deliver(job, rating(4.0), rating(5.0))

    assert rows_of(lake.silver_ratings.read(), "rating") == [(4.0,), (5.0,)]
    assert rows_of(lake.ledger.read(), "records_loaded") == [(1,), (2,)]
    invalid = lake.quarantine("silver_stream_ratings").read()
    assert rows_of(invalid, "reason") == [("missing_value",)]

    mtimes_before = get_file_mtimes(lake.root)
    deliver(job)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_replayed_batch_is_not_logged_twice(lake, deliver, monkeypatch):
    job = partial(ratings.stream_to_gold, lake)
    log_load = ratings.log_load
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ratings, "log_load", lambda *args: log_load(*args) and 1 / 0)
        deliver(job, rating(4.0))
    mtimes_before = get_file_mtimes(lake.root)
    deliver(job)
    assert get_file_mtimes(lake.root) == mtimes_before
    assert lake.ledger.read().count() == 1


def test_single_run_processes_multiple_micro_batches(lake, deliver):
    deliver(
        partial(ratings.stream_to_silver, lake), rating(4.0), rating(4.0), max_files=1
    )
    assert lake.silver_ratings.read().count() == 1
    assert lake.ledger.read().count() == 2


def test_future_dated_rating_does_not_advance_scheduled_load_watermark(lake, deliver):
    deliver(partial(ratings.stream_to_silver, lake), rating(4.0, rated="2030-01-01"))
    assert lake.ledger.mark("silver", "ratings") is None


def test_stream_with_trigger_interval_keeps_running(spark, lake, frame, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_parquet_stream(spark, str(input_dir), schemas.RECEIVED_RATINGS)
    query = ratings.stream_to_silver(
        lake, CheckpointedStream(stream_df, f"{tmp_path}/checkpoint", "1 second")
    )
    try:
        for value in (1.0, 2.0):
            frame([rating(value)], schemas.RECEIVED_RATINGS).write.parquet(
                f"{input_dir}/{value}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(lake.silver_ratings.read(), "rating") == [(1.0,), (2.0,)]


def test_stale_record_does_not_overwrite_newer_record(lake, frame, deliver):
    lake.gold_ratings.append(frame([(1, 1, 2.0, at("1998-03-02"))], schemas.RATINGS))
    job = partial(ratings.stream_to_gold, lake)
    deliver(job, rating(2.0, received="1998-04-01"))
    deliver(job, rating(5.0), rating(1.0, received="1998-04-01"))
    assert rows_of(lake.gold_ratings.read(), "rating") == [(2.0,)]


def test_gold_handles_null_keys_duplicates_and_late_rows_after_confirmation(
    lake, frame, deliver
):
    existing_rows = [
        (user_id, 1, 2.0, at("1998-03-02")) for user_id in (None, 1, 2, 3, 3)
    ]
    lake.gold_ratings.append(frame(existing_rows, schemas.RATINGS))
    job = partial(ratings.stream_to_gold, lake)
    null_key_row = (None, *rating(3.0)[1:])
    deliver(job, null_key_row)
    deliver(job, *[rating(2.0, received="1998-04-01")] * 2)
    deliver(job, rating(5.0), rating(4.0, rated="1998-03-01"), null_key_row)

    facts = rows_of(lake.gold_ratings.read(), "user_id", "rating")
    assert facts == [(None, 2.0), (1, 2.0), (1, 4.0), (2, 2.0), (3, 2.0), (3, 2.0)]
    assert lake.gold_confirmations.read().count() == 1
    assert lake.quarantine("gold_stream_ratings").read().count() == 2


def test_batch_without_changes_does_not_rewrite_fact_files(lake, frame, deliver):
    lake.gold_ratings.append(frame([(1, 1, 2.0, at("1998-03-02"))], schemas.RATINGS))
    mtimes_before = get_file_mtimes(lake.gold_ratings.path)
    deliver(partial(ratings.stream_to_gold, lake), rating(2.0))
    assert get_file_mtimes(lake.gold_ratings.path) == mtimes_before


@pytest.mark.parametrize("stored", [[], [5.0]])
def test_scheduled_load_does_not_overwrite_streamed_correction(
    lake, frame, deliver, stored
):
    lake.gold_ratings.append(
        frame([(1, 1, r, at("1998-03-02")) for r in stored], schemas.RATINGS)
    )
    lake.silver_ratings.append(frame([(1, 1, 2.0, at("1998-03-02"))], schemas.RATINGS))
    deliver(partial(ratings.stream_to_gold, lake), rating(5.0))
    gold.load_ratings(lake, RunWindow.week(at("1998-03-01")), at("1998-03-08"))
    assert rows_of(lake.gold_ratings.read(), "rating") == [(5.0,)]


def test_weekly_totals_count_late_rows_once_after_future_dated_row(lake, deliver):
    job = partial(totals.stream_weekly_totals, lake)
    deliver(job, rating(1.0), rating(1.0, rated="2030-01-01"))
    with broken(SnapshotTable, "replace"), pytest.raises(StreamingQueryException):
        deliver(job, rating(1.0))
    deliver(job)
    published = rows_of(totals.weekly_totals(lake).read(), "max_rated_at", "row_count")
    assert published == [(at("1998-03-02"), 2), (at("2030-01-01"), 1)]


def test_genre_totals_recover_from_failure_between_writes(lake, frame, deliver):
    movies = frame([(1, "Dust", None, None, "Drama")], schemas.MOVIES)
    job = partial(totals.stream_genre_totals, lake, movies)
    with broken(MonthlyTable, "append"), pytest.raises(StreamingQueryException):
        deliver(job, rating(2.0))
    deliver(job, rating(2.0), rating(4.0), rating(float("inf")))
    assert rows_of(totals.read_genre_activity(lake)) == [
        (at("1998-03-02").date(), "Drama", 2, 3.0)
    ]


def test_week_split_across_batches_uses_same_watermark(lake, deliver):
    job = partial(lateness.stream_split, lake)
    deliver(job, rating(1.0), rating(1.0, "1998-03-09", "1998-03-09"))
    second_batch_dates = ["1998-03-02", "1998-03-05", "2030-01-01"]
    deliver(job, *(rating(1.0, rated, "1998-03-10") for rated in second_batch_dates))
    assert [week[1:] for week in rows_of(lateness.build_lateness_report(lake))] == [
        (None, 1, 0, 0, at("1998-03-02")),
        (at("1998-03-02"), 2, 1, 1, at("1998-03-09")),
    ]


def test_user_history_ignores_replayed_exports(lake, deliver):
    def make_export(occupation, day):
        return 1, "30", "F", occupation, "1", at(day)

    send = partial(
        deliver, partial(dimensions.stream_users, lake), schema=schemas.USER_EXPORTS
    )
    with broken(QuarantineTable, "add"), pytest.raises(StreamingQueryException):
        send(make_export("baker", "1998-05-03"), make_export("cook", "1998-05-10"))
    send(
        make_export("baker", "1998-05-03"),
        make_export("a", "1998-05-17"),
        make_export("b", "1998-05-17"),
    )
    history = rows_of(dimensions.user_history(lake).read(), "occupation", "is_current")
    assert history == [("Baker", False), ("Cook", True)]
    assert rows_of(lake.quarantine("user_history").read(), "occupation") == [
        ("A",),
        ("B",),
    ]
