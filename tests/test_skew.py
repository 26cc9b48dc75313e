"""Test that no task receives all rows of a hot key, even when broadcast joins are unavailable.

A single key accounts for half of each skewed table. Spark's size thresholds are scaled down to
match the test data, and per-task shuffle read counts come from the event log.
"""

import json
import os
import re
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmark import build_session
from reelmark.datasets import RATINGS
from reelmark.datasets.ratings import get_valid_ratings
from reelmark.functions.times import from_epoch
from reelmark.models.duplicates import find_duplicate_groups
from reelmark.models.factors import FactorSettings
from reelmark.models.ratings import compute_adjusted_scores
from reelmark.models.recommendations import Recommender
from reelmark.models.similarity import find_nearest_movies
from reelmark.operators.merge import merge_type2
from reelmark.operators.timeline import join_as_of
from reelmark.plans import bronze
from reelmark.queries import layers, upkeep
from reelmark.reports import audience, dimensions, movies, sources
from reelmark.reports.lake import diff_gold_tables
from reelmark.runtime.scratch import Scratch
from reelmark.sources.deliveries import validate_files
from reelmark.streaming.ratings import stream_to_gold
from reelmark.streaming.replay import replay
from reelmark.streaming.runner import CheckpointedStream, read_parquet_stream
from tests.support import get_physical_plan

ROW_COUNT = 120_000

SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.default.parallelism": "16",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


@pytest.fixture(scope="module")
def event_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="module")
def spark(spark_settings, event_folder):
    # JVM launch settings persist across sessions, so start with the standard settings first.
    (SparkSession.getActiveSession() or build_session(spark_settings)).stop()
    session = build_session(
        {**spark_settings, **SCALED_DOWN_CONF, "spark.eventLog.dir": event_folder}
    )
    yield session
    session.stop()


@pytest.fixture
def events_of(spark, event_folder):
    """Run a job and return the Spark events of the given type logged during the run."""

    def collect_events(job, event_type="SparkListenerTaskEnd"):
        (log_path,) = event_folder.glob("local-*")
        with log_path.open() as event_log, Scratch(spark) as scratch:
            event_log.seek(0, os.SEEK_END)
            job(scratch).write.format("noop").mode("overwrite").save()
            spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
            return [
                json.loads(line) for line in event_log if f'{event_type}"' in line[:100]
            ]

    return collect_events


@pytest.fixture
def shuffled_rows(events_of):
    """Run a job and return the total number of shuffle records written."""

    def count_shuffled_rows(job):
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in events_of(job)
        )
        return sum(metrics["Shuffle Records Written"] for metrics in write_metrics)

    return count_shuffled_rows


@pytest.fixture
def rows_read(events_of):
    """Run a job and return the total number of input records scanned."""

    def count_input_rows(job):
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in events_of(job)
        )

    return count_input_rows


@pytest.fixture
def assert_spread(events_of):
    """Run a job and assert that shuffle reads stay within per-task and per-stage limits."""

    def check_shuffle_reads(job):
        tasks = events_of(job)
        reads_by_stage = defaultdict(list)
        for task in tasks:
            read_metrics = task["Task Metrics"]["Shuffle Read Metrics"]
            reads_by_stage[task["Stage ID"]].append(read_metrics["Total Records Read"])
        assert 0 < max(map(max, reads_by_stage.values())) < ROW_COUNT / 4
        assert max(map(sum, reads_by_stage.values())) < 4 * ROW_COUNT

    return check_shuffle_reads


@pytest.fixture
def largest_task(events_of, monkeypatch):
    """Run a job with a low ROWS_PER_TASK and return the maximum shuffle records read by a task."""
    monkeypatch.setattr("reelmark.runtime.session.ROWS_PER_TASK", 2000, raising=False)

    def get_max_shuffle_read(job):
        read_metrics = (
            task["Task Metrics"]["Shuffle Read Metrics"] for task in events_of(job)
        )
        return max(metrics["Total Records Read"] for metrics in read_metrics)

    return get_max_shuffle_read


def make_uniform_ratings(spark, row_count):
    """Generate ratings at one-minute intervals, with 20 per user."""
    return spark.range(row_count, numPartitions=4).select(
        F.expr("id DIV 20 AS user_id"),
        F.pmod(F.xxhash64("id"), F.lit(row_count // 10)).alias("item_id"),
        F.lit(4.0).alias("rating"),
        from_epoch(F.col("id") * 60).alias("rated_at"),
    )


def make_skewed_ratings(spark, skewed_column, uniform_column):
    """Generate ratings at one-minute intervals, half sharing one value of ``skewed_column``."""
    row_id = F.col("id")
    return spark.range(ROW_COUNT, numPartitions=16).select(
        F.when(row_id % 2 == 0, -1).otherwise(F.floor(row_id / 8)).alias(skewed_column),
        F.pmod(F.xxhash64(row_id), F.lit(ROW_COUNT // 2)).alias(uniform_column),
        F.lit(4.0).alias("rating"),
        from_epoch(row_id * 60).alias("rated_at"),
    )


@pytest.fixture
def hot_user(spark):
    return make_skewed_ratings(spark, "user_id", "item_id")


@pytest.fixture
def hot_movie(spark):
    return make_skewed_ratings(spark, "item_id", "user_id")


@pytest.fixture
def history(hot_user):
    return hot_user.selectExpr(
        "user_id",
        "'F' AS gender",
        "30 AS age",
        "'Baker' AS occupation",
        "string(item_id) AS zip_code",
        "rated_at AS valid_from",
        "rated_at AS valid_to",
        "true AS is_current",
    )


@pytest.fixture
def catalogue(spark):
    return spark.range(-1, ROW_COUNT, numPartitions=16).selectExpr(
        "id AS item_id",
        "string(id) AS movie_title",
        "timestamp_ntz'1990-01-01' AS release_date",
        "if(id % 2 = 0, 'same', string(id DIV 4)) AS imdb_url",
        "'Drama' AS primary_genre",
    )


def test_skew_check_detects_window_over_hot_key(assert_spread, hot_user):
    numbered = hot_user.selectExpr(
        "row_number() OVER (PARTITION BY user_id ORDER BY rated_at)"
    )
    with pytest.raises(AssertionError):
        assert_spread(lambda _: numbered)


def test_sessionization_handles_skew(assert_spread, hot_user):
    assert_spread(lambda _: audience.summarise_sessions(hot_user))


def test_point_in_time_join_handles_skew(assert_spread, hot_user, history, catalogue):
    assert_spread(lambda _: audience.ratings_in_context(hot_user, history, catalogue))


def test_scd2_audit_handles_skew(assert_spread, history):
    assert_spread(lambda _: dimensions.audit_scd2_history(history, "user_id"))


def test_scd2_merge_handles_skew(assert_spread, history):
    export = history.dropDuplicates(["user_id"]).drop(
        "valid_from", "valid_to", "is_current"
    )
    export = export.withColumn("exported_at", from_epoch(F.lit(2**30)))
    assert_spread(
        lambda scratch: merge_type2(history, export, ["user_id"], ["zip_code"], scratch)
    )


def test_validation_handles_many_conflicting_rows_for_one_key(assert_spread, hot_user):
    conflicting_ratings = hot_user.selectExpr(
        "user_id",
        "1L AS item_id",
        "double(item_id) AS rating",
        "timestamp_ntz'1998' AS rated_at",
    )
    assert_spread(lambda scratch: RATINGS.rules.admit(conflicting_ratings, scratch)[1])


def test_large_month_partition_write_is_distributed(assert_spread, lake, hot_user):
    table = lake.silver_ratings
    assert_spread(lambda _: table.append(hot_user) or table.read())


@pytest.mark.parametrize(
    "report",
    [movies.rating_summary, movies.best_per_genre, movies.genre_trend, movies.trending],
)
def test_movie_reports_handle_skew(assert_spread, hot_movie, catalogue, report):
    assert_spread(lambda _: report(hot_movie, catalogue))


def test_median_handles_hot_movie_with_all_distinct_ratings(
    assert_spread, hot_movie, catalogue
):
    minutes = F.expr(
        "double(timestampdiff(MINUTE, timestamp_ntz'1970-01-01', rated_at))"
    )

    def job(scratch):
        summary = movies.rating_summary(
            hot_movie.withColumn("rating", minutes), catalogue
        )
        summary = scratch.stage(summary)
        assert summary.where("item_id = -1").first().median_rating == ROW_COUNT / 2 - 1
        return summary

    assert_spread(job)


def test_recommendations_handle_candidates_shared_by_all_users(
    spark, assert_spread, catalogue
):
    history = spark.range(ROW_COUNT // 3, numPartitions=16).selectExpr(
        "id user_id", "id % 2 item_id"
    )
    assert_spread(
        lambda scratch: Recommender(history, catalogue, scratch, top=1).popular()
    )


def test_iterative_fit_handles_skew(assert_spread, hot_movie):
    settings = FactorSettings(rank=0, iterations=2)
    assert_spread(lambda scratch: compute_adjusted_scores(hot_movie, scratch, settings))


def test_similarity_avoids_pair_explosion_for_hot_users(assert_spread, hot_user):
    split_user_id = F.expr("if(user_id < 0, -1 - item_id % 3, user_id)")
    ratings = hot_user.withColumns(
        {"user_id": split_user_id, "item_id": F.expr("item_id DIV 6")}
    )
    assert_spread(lambda scratch: find_nearest_movies(ratings, scratch))


def test_duplicate_detection_handles_large_group(assert_spread, hot_movie, catalogue):
    assert_spread(lambda scratch: find_duplicate_groups(catalogue, hot_movie, scratch))


def test_similarity_shuffle_scales_linearly_with_catalogue_for_dense_ratings(
    spark, shuffled_rows
):
    def measure_shuffle(catalogue_size):
        pairs = spark.range(20 * catalogue_size).where("pmod(xxhash64(id), 10) < 8")
        ratings = pairs.selectExpr(
            "id % 20 AS user_id", "id DIV 20 AS item_id", "5D AS rating"
        )
        return shuffled_rows(lambda scratch: find_nearest_movies(ratings, scratch))

    assert measure_shuffle(4000) < 2.4 * measure_shuffle(2000)


def test_cooccurrences_are_counted_without_shuffling_pairs(spark, shuffled_rows):
    ratings = spark.range(10_000).selectExpr(
        "id DIV 50 AS user_id", "pmod(xxhash64(id), 4000) AS item_id", "5D AS rating"
    )
    pair_count = 200 * 50 * 49 / 2
    assert (
        shuffled_rows(lambda scratch: find_nearest_movies(ratings, scratch))
        < pair_count / 3
    )


def test_similarity_distributes_hot_movies_across_tasks(spark, assert_spread):
    ratings = spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id DIV 3 AS user_id",
        "if(id % 3 < 2, id % 3, 2 + id % 1000) AS item_id",
        "5D AS rating",
    )

    def job(scratch):
        nearest = find_nearest_movies(ratings, scratch)
        assert nearest.where("item_id = 0 AND rank_no = 1").first()[2:] == (
            1,
            ROW_COUNT // 3,
            1.0,
        )
        return nearest

    assert_spread(job)


def test_as_of_join_shuffles_facts_once(shuffled_rows, hot_user, history):
    versions = history.where("hash(valid_from) % 100 = 0")
    shuffled_count = shuffled_rows(
        lambda _: join_as_of(hot_user, versions, "user_id", "rated_at")
    )
    assert shuffled_count < 1.1 * ROW_COUNT


def test_bronze_ingestion_scans_source_once(events_of, lake, hot_user):
    source = bronze.Source(hot_user, hot_user.columns, None)
    tasks = events_of(
        lambda _: bronze.ingest_sources(lake, {"ratings": source}) and hot_user.limit(0)
    )
    assert (
        sum(task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks)
        == ROW_COUNT
    )


@pytest.mark.parametrize("query", [layers.weekly_run, upkeep.withdrawn_ratings_purge])
def test_load_plans_avoid_nested_loop_joins_and_python_udfs(
    spark, events_of, table_folder, query
):
    start_events = events_of(
        lambda _: query(spark, table_folder("sf0.001")), "SQLExecutionStart"
    )
    plans = "".join(event["physicalPlanDescription"] for event in start_events)
    assert "InsertIntoHadoopFsRelationCommand" in plans
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plans)


def test_similarity_task_size_is_bounded(spark, largest_task):
    assert (
        largest_task(
            lambda scratch: find_nearest_movies(
                make_uniform_ratings(spark, 40_000), scratch
            )
        )
        < 12_000
    )


def test_compaction_does_not_buffer_partitions_in_memory(spark, events_of, lake):
    table = lake.silver_ratings
    table.append(make_uniform_ratings(spark, ROW_COUNT), files_by=F.col("user_id") % 2)
    tasks = events_of(lambda _: table.compact(128 << 20) and table.read())
    assert max(task["Task Metrics"]["Peak Execution Memory"] for task in tasks) == 0
    assert (len(table.read().inputFiles()), table.read().distinct().count()) == (
        3,
        ROW_COUNT,
    )


@pytest.mark.parametrize(("resent", "most_moved"), [("rating = 1", 0.1), ("true", 3.2)])
def test_streamed_corrections_have_bounded_shuffle(
    spark, shuffled_rows, lake, resent, most_moved
):
    existing = make_uniform_ratings(spark, ROW_COUNT)
    lake.gold_ratings.append(existing)
    source = existing.selectExpr(
        "user_id",
        "item_id",
        "if(user_id % 200 = 0, 1D, rating) AS rating",
        "timestampdiff(SECOND, timestamp_ntz'1970-01-01', rated_at) AS rated_epoch",
        "timestamp_ntz'1998-01-01' AS received_at",
    )

    def job(_):
        replay(
            source.where(resent), F.col("received_at"), partial(stream_to_gold, lake), 1
        )
        return existing.limit(0)

    assert shuffled_rows(job) < most_moved * ROW_COUNT
    counts = dict(lake.gold_ratings.read().groupBy("rating").count().collect())
    assert counts == {1: ROW_COUNT // 200, 4: ROW_COUNT - ROW_COUNT // 200}


def test_micro_batch_is_not_rescanned_for_row_count(spark, rows_read, lake, tmp_path):
    existing = make_uniform_ratings(spark, ROW_COUNT)
    lake.gold_ratings.append(existing)
    lake.gold_confirmations.append(
        existing.withColumn("received_at", F.col("rated_at"))
    )
    source = existing.selectExpr(
        "user_id",
        "item_id",
        "if(user_id % 200 = 0, 1D, rating) AS rating",
        "timestampdiff(SECOND, timestamp_ntz'1970-01-01', rated_at) AS rated_epoch",
        "timestamp_ntz'1998-01-01' AS received_at",
    )
    source.write.parquet(f"{tmp_path}/inbox")
    stream = CheckpointedStream(
        read_parquet_stream(spark, f"{tmp_path}/inbox", source.schema),
        f"{tmp_path}/checkpoint",
    )
    read_count = rows_read(
        lambda _: stream_to_gold(lake, stream).awaitTermination() or existing.limit(0)
    )
    # Incoming rows are scanned twice, facts four times, and old and new confirmations once each.
    assert read_count < 8.2 * ROW_COUNT
    assert lake.gold_ratings.read().where("rating = 1").count() == ROW_COUNT // 200


def test_gold_diff_joins_only_changed_days(spark, shuffled_rows, lake):
    ratings = make_uniform_ratings(spark, ROW_COUNT)
    changed = ratings.withColumn("rating", F.expr("if(user_id = 3000, null, rating)"))
    lake.gold_ratings.append(changed.where("user_id >= 2"))
    baseline = {
        "movies": lake.gold_movies.read(),
        "users": lake.gold_users.read(),
        "ratings": ratings.where("user_id NOT BETWEEN 5000 AND 5002"),
    }

    def job(scratch):
        diff = scratch.stage(diff_gold_tables(lake, baseline))
        assert diff.where("dataset_name = 'ratings'").first()[1:5] == (
            ROW_COUNT - 40,
            60,
            40,
            20,
        )
        return diff

    assert shuffled_rows(job) < 0.2 * ROW_COUNT


@pytest.mark.parametrize(
    ("first_changed", "most_read"), [(ROW_COUNT, 2.1), (ROW_COUNT // 20 - 1, 3.4)]
)
def test_gold_diff_rescans_only_changed_data(
    spark, rows_read, lake, first_changed, most_read
):
    ratings = make_uniform_ratings(spark, ROW_COUNT)
    is_changed = F.col("user_id") >= first_changed
    lake.gold_ratings.append(
        ratings.withColumn("rating", F.when(is_changed, 1.0).otherwise(4.0))
    )
    baseline = {"movies": lake.gold_movies.read(), "users": lake.gold_users.read()}
    baseline["ratings"] = ratings
    assert rows_read(lambda _: diff_gold_tables(lake, baseline)) < most_read * ROW_COUNT


def test_large_delivered_file_is_parsed_once_in_parallel(spark, lake, capsys):
    files = spark.range(1).selectExpr(
        "id AS file_id",
        "'ratings' AS dataset_name",
        "'ratings.csv' AS file_path",
        "'user_id,item_id,rating,timestamp' AS header_text",
        "timestamp_ntz'1998-01-01' AS delivered_at",
        "timestamp_ntz'1998-01-01' AS modified_at",
    )
    lines = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "id AS line_id", "0L AS file_id", "concat(id, ',7.0,4.5,', id) AS csv_text"
    )
    bronze.ingest_inspected_files(lake, validate_files(files, lines).collect(), lines)
    ratings = get_valid_ratings(lake.bronze("ratings").read())
    partition_sizes = [
        size for _, size in ratings.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROW_COUNT > 4 * max(partition_sizes)
    assert get_physical_plan(ratings, capsys).count("RLIKE") == len(
        RATINGS.file_columns
    )


def test_key_validation_task_size_is_bounded(spark, largest_task):
    ratings = make_uniform_ratings(spark, 80_000).withColumnRenamed(
        "rated_at", "rated_epoch"
    )
    catalogue = spark.range(5).toDF("item_id")
    users = spark.range(5).toDF("user_id")
    assert (
        largest_task(
            lambda _: sources.find_raw_key_violations(catalogue, users, ratings)
        )
        < 3000
    )


def test_sessionization_task_size_is_bounded(spark, largest_task):
    assert (
        largest_task(
            lambda _: audience.summarise_sessions(make_uniform_ratings(spark, 80_000))
        )
        < 3500
    )
