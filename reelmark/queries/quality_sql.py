"""DuckDB SQL that computes the expected results for :mod:`reelmark.queries.quality`."""

from reelmark.queries.ingestion_sql import FILES
from reelmark.queries.shared_sql import (
    AGE,
    CORRECTED_RATINGS,
    WATERMARK_TIME,
    RATING_COLUMNS,
    RATING_KEY,
    VALID_RATINGS,
    as_date,
    as_integer,
    clean_movies,
    clean_users,
    present,
    rating_watermark,
    coerced_users,
    unique_key_rows,
    strip_whitespace,
    start_of_week,
)

_DATASETS = "(VALUES ('movies'), ('ratings'), ('users')) datasets(dataset_name)"

COLUMN_CONTRACT_REPORT = f"""
    SELECT file_id, column_name,
        CASE WHEN NOT list_contains(header, column_name) THEN 'missing'
             WHEN NOT list_contains(expected, column_name) THEN 'extra' ELSE 'ok' END AS status,
        list_has_all(header, expected) AS file_passes
    FROM (SELECT *, unnest(list_distinct(header || expected)) AS column_name
          FROM {FILES} WHERE header IS NOT NULL)"""

SOURCE_FRESHNESS = f"""
    WITH ages AS (
        SELECT run_at, dataset_name, (
            SELECT max(modified_at) FROM source_files f
            WHERE f.dataset_name = datasets.dataset_name AND header_text IS NOT NULL
              AND delivered_at <= run_at) AS last_modified
        FROM (SELECT DISTINCT delivered_at AS run_at FROM source_files), {_DATASETS})
    SELECT *, coalesce(last_modified >= run_at - INTERVAL 7 DAY, false) AS is_fresh,
           bool_and(is_fresh) OVER (PARTITION BY run_at) AS gold_may_run
    FROM ages"""


def _unpivot_columns(dataset: str) -> str:
    # Casting to VARCHAR turns a floating-point NaN into one of the missing-value tokens.
    return f"""
        SELECT '{dataset}' AS dataset_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_{dataset})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""


NULL_PROFILE = f"""
    SELECT dataset_name, column_name, count(*) - count({present("cell")}) AS null_count,
           count(*) AS row_count,
           sum(null_count) OVER (PARTITION BY dataset_name)::BIGINT AS dataset_nulls
    FROM ({_unpivot_columns("movies")} UNION ALL {_unpivot_columns("users")} UNION ALL {_unpivot_columns("ratings")})
    GROUP BY dataset_name, column_name HAVING null_count > 0"""

KEY_VIOLATIONS = """
    WITH keyed AS (
        SELECT 'movies' AS dataset_name, item_id, item_id IS NULL AS has_null,
               [movie_title, release_date, imdb_url, primary_genre] AS content FROM raw_movies
        UNION ALL BY NAME
        SELECT 'users' AS dataset_name, user_id, user_id IS NULL AS has_null,
               [age, gender, occupation, zip_code] AS content FROM raw_users
        UNION ALL BY NAME
        SELECT 'ratings' AS dataset_name, user_id, item_id, rated_epoch,
               user_id IS NULL OR item_id IS NULL OR rated_epoch IS NULL AS has_null,
               [CASE WHEN rating = 0 THEN '0' ELSE rating::VARCHAR END] AS content
        FROM raw_ratings)
    SELECT dataset_name, user_id, item_id, rated_epoch, count(*) AS row_count,
        count(DISTINCT content) AS variant_count,
        CASE WHEN has_null THEN 'null_key' WHEN variant_count > 1 THEN 'conflict' ELSE 'repeat' END
            AS reason
    FROM keyed GROUP BY dataset_name, user_id, item_id, rated_epoch, has_null
    HAVING has_null OR row_count > 1"""

USERS_CONFORM = f"""
    SELECT user_id, gender, typed_age AS age, age_text, occupation, zip_code,
        CASE WHEN user_id IS NULL THEN 'null_key'
             WHEN length(gender) > 1 THEN 'bad_gender'
             WHEN age_text IS NOT NULL AND typed_age IS NULL THEN 'bad_age' END AS reject_reason
    FROM (SELECT *, age AS age_text, {AGE} AS typed_age FROM {clean_users("raw_users")})"""

MOVIE_DROP_REASONS = f"""
    WITH judged AS (
        SELECT item_id, movie_title, release_date,
            CASE WHEN item_id IS NULL THEN 'no_id'
                 WHEN {present("movie_title")} IS NULL THEN 'no_title'
                 WHEN {present("release_date")} IS NULL THEN 'no_date'
                 WHEN released IS NULL THEN 'bad_date'
                 WHEN released > TIMESTAMP '1997-09-28' THEN 'after_cutoff' END AS reason
        FROM (SELECT *, {as_date(strip_whitespace("release_date"))} AS released FROM raw_movies))
    SELECT *, EXISTS (FROM judged kept WHERE kept.item_id = j.item_id AND kept.reason IS NULL)
        AS id_survives
    FROM judged j WHERE reason IS NOT NULL"""

WEEKLY_LOAD_ACCOUNTING = f"""
    WITH judged AS (
        SELECT CASE
            WHEN user_id IS NULL OR item_id IS NULL OR rated_epoch IS NULL OR rating IS NULL
                OR isnan(rating) THEN 'missing_value'
            WHEN rated_epoch NOT BETWEEN 0 AND 2147483647 THEN 'bad_time'
            WHEN rated_epoch < epoch(TIMESTAMP '1998-03-29') THEN 'before_window'
            WHEN rated_epoch >= epoch(TIMESTAMP '1998-04-05') THEN 'after_window'
            WHEN rated_epoch <= epoch({rating_watermark("gold")}) THEN 'behind_mark'
            WHEN row_number() OVER (PARTITION BY user_id, item_id, rated_epoch, rating) > 1
                THEN 'repeat'
            WHEN count(DISTINCT rating) FILTER (NOT isnan(rating))
                OVER (PARTITION BY user_id, item_id, rated_epoch) > 1 THEN 'key_conflict'
            ELSE 'loaded' END AS outcome
        FROM raw_ratings)
    SELECT outcome, count(judged.outcome) AS row_count
    FROM (SELECT unnest(['missing_value', 'bad_time', 'before_window', 'after_window',
                         'behind_mark', 'repeat', 'key_conflict', 'loaded']) AS outcome)
    LEFT JOIN judged USING (outcome) GROUP BY outcome"""

WEEKLY_LOAD_STATS = f"""
    SELECT week_start, count(rated_at) AS row_count,
           count(DISTINCT ({RATING_COLUMNS})) FILTER (rated_at IS NOT NULL) AS batch_size,
           count(DISTINCT month(rated_at))::INTEGER AS months_touched,
           max(rated_at) AS max_rated_at,
           avg(batch_size) OVER (ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
               AS prior_mean
    FROM (SELECT DATE '1997-09-28' + 7 * range::INTEGER AS week_start FROM range(35))
    LEFT JOIN {VALID_RATINGS} ON week_start = {start_of_week("rated_at")}
    GROUP BY week_start"""

LATE_ARRIVAL_LOSS = f"""
    WITH keyed AS (
        SELECT week_start, list(rating) AS ratings,
               list(rating) FILTER (received_at <= (week_start + 7)::TIMESTAMP) AS on_time
        FROM (SELECT *, {start_of_week("rated_at")} AS week_start FROM {VALID_RATINGS})
        GROUP BY week_start, {RATING_KEY})
    SELECT week_start, count(*) AS key_count, count(*) - count(on_time) AS late_keys,
           count(*) FILTER (NOT list_has_all(on_time, ratings)) AS missed_corrections,
           late_keys / key_count AS late_share
    FROM keyed GROUP BY week_start"""

LOOKBACK_COVERAGE = f"""
    WITH keyed AS (
        SELECT greatest(0, ceil(epoch(min(received_at) - ({start_of_week("rated_at")} + 7)) / 604800))
            AS weeks
        FROM {VALID_RATINGS} SEMI JOIN {CORRECTED_RATINGS} USING ({RATING_COLUMNS}) GROUP BY {RATING_KEY})
    SELECT weeks::INTEGER AS lookback_weeks, count(*) AS key_count,
           sum(key_count) OVER (ORDER BY weeks) / sum(key_count) OVER () AS covered_share
    FROM keyed GROUP BY weeks"""

SOURCE_GOLD_RECONCILIATION = f"""
    SELECT {start_of_week("rated_at")} AS week_start,
        count(*) FILTER (sent.rating = stored.rating) AS equal_count,
        count(*) FILTER (sent.user_id = stored.user_id) - equal_count AS differing_count,
        count(*) FILTER (stored.user_id IS NULL) AS missing_count,
        count(*) FILTER (sent.user_id IS NULL) AS extra_count,
        equal_count = count(*) AS in_sync
    FROM {CORRECTED_RATINGS} sent FULL JOIN stored_ratings stored USING ({RATING_KEY})
    GROUP BY week_start"""

LEDGER_MARKS = f"""
    WITH entries AS (
        SELECT layer, dataset_name, true AS is_entry,
               CASE WHEN dataset_name <> 'users' THEN {WATERMARK_TIME} END AS moment,
               CASE WHEN dataset_name = 'users' THEN {as_integer("max_value")} END AS id
        FROM load_ledger)
    SELECT layer, dataset_name, max(moment) AS mark_time, max(id) AS mark_id,
           count(is_entry) AS entry_count, entry_count - count(moment) - count(id) AS invalid_count
    FROM (FROM (VALUES ('silver'), ('gold')) layers(layer), {_DATASETS})
    LEFT JOIN entries USING (layer, dataset_name) GROUP BY layer, dataset_name"""

LEDGER_AUDIT = f"""
    WITH marks AS (
        SELECT {WATERMARK_TIME} AS mark_time, max(records_loaded) AS rows_logged FROM load_ledger
        WHERE layer = 'gold' AND dataset_name = 'ratings' AND mark_time IS NOT NULL
        GROUP BY mark_time
    ), loads AS (
        SELECT row_number() OVER by_time::INTEGER AS load_no, *,
               lag(mark_time) OVER by_time AS mark_before
        FROM (FROM marks UNION ALL SELECT NULL, NULL)
        WINDOW by_time AS (ORDER BY mark_time NULLS LAST)
    ), found AS (
        SELECT load_no, mark_time, rows_logged, (
            SELECT count(*) FROM stored_ratings
            WHERE coalesce(rated_at <= mark_time, true) AND coalesce(rated_at > mark_before, true)
        ) AS rows_found FROM loads)
    SELECT *, rows_found - rows_logged AS difference FROM found"""


def _orphan_references(dimension: str, join_key: str) -> str:
    return f"""
        SELECT '{dimension}' AS dimension_name, {join_key} AS missing_id, count(*) AS rating_count,
               min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
        FROM stored_ratings ANTI JOIN stored_{dimension} USING ({join_key}) GROUP BY {join_key}"""


ORPHAN_REFERENCES = f"{_orphan_references('users', 'user_id')} UNION ALL {_orphan_references('movies', 'item_id')}"

USER_HISTORY_AUDIT = """
    WITH versions AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS next_start,
               sum(is_current::INTEGER) OVER (PARTITION BY user_id) AS currents
        FROM stored_users
    ), checked AS (
        SELECT user_id, valid_from, unnest([
            CASE WHEN valid_to < next_start THEN 'gap' END,
            CASE WHEN coalesce(valid_to, TIMESTAMP 'infinity') > next_start THEN 'overlap' END,
            CASE WHEN valid_to <= valid_from THEN 'empty_period' END,
            CASE WHEN is_current = (valid_to IS NOT NULL) THEN 'flag_mismatch' END,
            CASE WHEN next_start IS NULL AND currents = 0 THEN 'no_current' END,
            CASE WHEN is_current AND currents > 1 THEN 'several_current' END]) AS problem
        FROM versions)
    SELECT * FROM checked WHERE problem IS NOT NULL"""

USER_CHANGE_SET = f"""
    WITH exported AS (
        SELECT user_id, count(*) AS pairs,
               CASE WHEN pairs = 1 THEN min(occupation) END AS new_occupation,
               CASE WHEN pairs = 1 THEN min(zip_code) END AS new_zip_code
        FROM (SELECT DISTINCT user_id, occupation, zip_code FROM {coerced_users("raw_users")})
        GROUP BY user_id
    ), stored AS (
        SELECT user_id, is_current, nullif(occupation, '') AS old_occupation,
               nullif(zip_code, '') AS old_zip_code
        FROM stored_users WHERE is_current
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY valid_from DESC) = 1)
    SELECT user_id,
        CASE WHEN pairs IS NULL THEN 'absent' WHEN pairs > 1 THEN 'conflict'
             WHEN is_current IS NULL THEN 'new'
             WHEN old_occupation IS DISTINCT FROM new_occupation
               OR old_zip_code IS DISTINCT FROM new_zip_code THEN 'changed'
             ELSE 'unchanged' END AS change_type,
        old_occupation, new_occupation, old_zip_code, new_zip_code
    FROM exported FULL JOIN stored USING (user_id)"""

_DISTINCT_EXPORTS = f"(SELECT DISTINCT * FROM {clean_movies('movie_exports')})"

MOVIE_CHANGE_LOG = f"""
    WITH appearances AS (
        SELECT * REPLACE (strftime(release_date, '%Y-%m-%d') AS release_date)
        FROM {unique_key_rows(_DISTINCT_EXPORTS, "item_id, exported_at")} WHERE item_id IS NOT NULL)
    SELECT item_id, exported_at, column_name, lag(exported_at) OVER by_time AS previous_at,
           lag(new_value) OVER by_time AS old_value, new_value
    FROM appearances UNPIVOT INCLUDE NULLS (
        new_value FOR column_name IN (movie_title, release_date, imdb_url, primary_genre))
    WINDOW by_time AS (PARTITION BY item_id, column_name ORDER BY exported_at)
    QUALIFY previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value"""
