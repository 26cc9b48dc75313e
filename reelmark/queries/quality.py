"""Data quality checks for the sources, loads, load ledger and dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.datasets import DATASETS, RATINGS, USERS
from reelmark.datasets.users import clean_users
from reelmark.operators.cleaning import union_all
from reelmark.operators.incremental import get_high_water_mark
from reelmark.plans.outcome import make_run_id
from reelmark.plans.policy import DEFAULT_POLICY
from reelmark.queries.inputs import (
    BACKLOG_END,
    DUE_WEEK,
    RUN_TIME,
    create_temp_lake,
    read_input,
    read_inputs,
)
from reelmark.reports import dimensions, ledger, loads, sources
from reelmark.runtime.session import run_concurrently
from reelmark.schedule import GO_LIVE
from reelmark.sources.lake import GOLD


def column_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file's header against its dataset's expected columns.

    Column names are matched exactly and reported as ``ok``, ``missing`` or ``extra``. A file
    passes if no expected column is missing.
    """
    return sources.check_column_contracts(read_input(spark, data_dir, "source_files"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dataset freshness at each delivery and whether the gold load could run.

    A dataset is fresh if a file downloaded by then was modified within the previous seven days.
    """
    return sources.check_freshness(
        read_input(spark, data_dir, "source_files"), DEFAULT_POLICY.max_age
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the three raw datasets.

    Includes nulls, NaNs and the source's missing-value tokens. Fully populated columns are omitted.
    """
    return sources.count_missing_values(
        {name: read_input(spark, data_dir, f"raw_{name}") for name in DATASETS}
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null and duplicate keys in the three raw datasets.

    ``repeat`` means exact duplicates, which cleaning removes. ``conflict`` means rows that share a
    key but differ in value. ``null_key`` rows can never be loaded.
    """
    raw_dfs = read_inputs(spark, data_dir, "raw_movies", "raw_users", "raw_ratings")
    return sources.find_raw_key_violations(*raw_dfs)


def users_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid user rows to a mart, quarantine the rest and return both sets.

    ``reject_reason`` is ``null_key``, ``bad_gender`` (more than one character) or ``bad_age``
    (anything but plain digits). ``age_text`` holds the age before casting.
    """
    users_df = clean_users(read_input(spark, data_dir, "raw_users")).withColumn(
        "age_text", F.col("age")
    )
    valid_df, rejected_df = USERS.rules.conform(users_df)
    lake = create_temp_lake(spark)
    written_dfs = run_concurrently(
        spark,
        lambda: lake.mart("conforming_users").replace(valid_df),
        lambda: lake.quarantine("rejected_users").add(
            rejected_df, make_run_id(RUN_TIME)
        ),
    )
    typed_df = union_all(df.withColumns(USERS.rules.typed(df)) for df in written_dfs)
    reject_reason = F.col("reason").alias("reject_reason")
    return typed_df.select(
        "user_id", "gender", "age", "age_text", "occupation", "zip_code", reject_reason
    )


def movie_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw movie rows dropped before silver, with the reason for each.

    A row is dropped for a missing id, title or date, an unparseable date, or a release after the
    cutoff. ``id_survives`` is true if another row with the same id passes these checks.
    """
    movies_df = read_input(spark, data_dir, "raw_movies")
    return sources.explain_dropped_movies(movies_df, DUE_WEEK.release_cutoff())


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality and most frequent values of the source ratings' key columns.

    Values that reach 1.5 percent of a column are reported as hot keys to warn of data skew.
    """
    ratings_df = read_input(spark, data_dir, "raw_ratings")
    return sources.profile_keys(ratings_df, ["user_id", "item_id", "rated_epoch"])


def weekly_load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source ratings by outcome for the scheduled week's gold load.

    Each row is attributed to the first step that drops it, or to ``loaded``, so the eight outcomes
    sum to the source row count.
    """
    raw_df, ledger_df = read_inputs(spark, data_dir, "raw_ratings", "load_ledger")
    return loads.count_rows_by_outcome(
        raw_df, DUE_WEEK, get_high_water_mark(ledger_df, GOLD, RATINGS.name)
    )


def weekly_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each weekly batch since go-live alongside a trailing average.

    ``row_count`` includes duplicates and ``batch_size`` does not. ``prior_mean`` averages up to four
    preceding weeks to help detect empty weeks and spikes.
    """
    return loads.compute_weekly_load_stats(
        read_input(spark, data_dir, "raw_ratings"), GO_LIVE, BACKLOG_END
    )


def late_arrival_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving ratings and corrections missed by each weekly load.

    A key is late if none of its rows arrived by the end of the week. It has a missed correction if
    a row arrived on time and a different rating arrived after the week ended.
    """
    return loads.count_late_arrivals(read_input(spark, data_dir, "raw_ratings"))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of final ratings captured by each lookback window, measured in weeks."""
    return loads.compute_lookback_coverage(read_input(spark, data_dir, "raw_ratings"))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating arrival delays to help decide how long a load should wait for late data.

    Returns the median, the 95th and 99th percentiles and the exact maximum, in seconds, per arrival
    month.
    """
    return loads.estimate_arrival_delays(read_input(spark, data_dir, "raw_ratings"))


def source_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table against the source ratings by week.

    Each key's stored rating is compared with its latest source rating and counted as equal,
    differing (stale), missing from the fact table or extra (deleted from the source).
    """
    return loads.reconcile(
        *read_inputs(spark, data_dir, "raw_ratings", "stored_ratings")
    )


def ledger_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark for each layer and dataset, ignoring invalid ledger entries.

    The watermark is the maximum logged value, not the most recent one. It is a timestamp for movies
    and ratings, and an id for users.
    """
    return ledger.get_current_watermarks(read_input(spark, data_dir, "load_ledger"))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the logged size of each gold rating load against the fact table.

    A load owns the rows after the previous mark and up to its own. The last row, without a mark,
    counts those that no load has logged.
    """
    return ledger.audit_loads(
        *read_inputs(spark, data_dir, "load_ledger", "stored_ratings")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user and movie ids in the fact table that have no matching dimension row."""
    warehouse_dfs = read_inputs(
        spark, data_dir, "stored_ratings", "stored_users", "stored_movies"
    )
    return dimensions.find_orphan_references(*warehouse_dfs)


def user_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and incorrect current flags in the SCD2 user dimension.

    A version is listed once for each problem: ``gap``, ``overlap``, ``empty_period``,
    ``flag_mismatch``, ``no_current`` or ``several_current``.
    """
    return dimensions.audit_scd2_history(
        read_input(spark, data_dir, "stored_users"), "user_id"
    )


def user_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from merging the user export into the dimension.

    Users are compared on occupation and zip code and classified as ``new``, ``changed``,
    ``unchanged``, ``conflict`` (conflicting export rows) or ``absent`` (not in the export).
    """
    return dimensions.preview_user_merge(
        *read_inputs(spark, data_dir, "raw_users", "stored_users")
    )


def movie_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level change log from the exports, since the movie dimension keeps no history.

    Consecutive snapshots of each movie are compared after cleaning, so differences in padding or
    date format do not count as changes.
    """
    return dimensions.build_movie_change_log(
        read_input(spark, data_dir, "movie_exports")
    )
