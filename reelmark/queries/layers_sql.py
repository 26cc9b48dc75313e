"""DuckDB SQL that computes the expected results of :mod:`reelmark.queries.layers`."""

from reelmark.queries.shared_sql import (
    AGE,
    DISTINCT_RATINGS,
    IN_DUE_WEEK,
    MONTH_KEY,
    RATING_KEY,
    conforming_users,
    distinct_users,
    after_watermark,
    rating_batch,
    released_movies,
    unique_key_rows,
    upsert_batch,
    versioned_users,
)

_SILVER_MOVIES = released_movies("raw_movies")
_SILVER_USERS = distinct_users("raw_users")
_SILVER_WEEK = (
    f"(FROM {DISTINCT_RATINGS} WHERE {IN_DUE_WEEK} AND {after_watermark('silver')})"
)
_SILVER_RATINGS = f"(FROM stored_ratings UNION FROM {_SILVER_WEEK})"

_DUE_IN_GOLD = f"{IN_DUE_WEEK} AND {after_watermark('gold')} AND NOT isnan(rating)"
_MOVIE_BATCH = unique_key_rows(_SILVER_MOVIES, "item_id")
_USER_BATCH = conforming_users("raw_users", "user_id")
_GOLD_WEEK = f"(FROM {DISTINCT_RATINGS} WHERE {_DUE_IN_GOLD})"
_RATING_BATCH = unique_key_rows(_GOLD_WEEK, RATING_KEY)

_GOLD_MOVIES = upsert_batch("stored_movies", _MOVIE_BATCH, "item_id")
_GOLD_USERS = versioned_users(
    f"(SELECT *, TIMESTAMP '1998-06-01' AS exported_at FROM {_USER_BATCH})"
)
_GOLD_RATINGS = upsert_batch("stored_ratings", _RATING_BATCH, RATING_KEY)

GOLD_BATCHES = {"movies": _MOVIE_BATCH, "users": _USER_BATCH, "ratings": _RATING_BATCH}
GOLD_TABLES = {"movies": _GOLD_MOVIES, "users": _GOLD_USERS, "ratings": _GOLD_RATINGS}
WATERMARK_EXPRESSIONS = {
    "movies": "strftime(max(release_date), '%Y-%m-%d %H:%M:%S')",
    "users": "max(user_id)::VARCHAR",
    "ratings": "strftime(max(rated_at), '%Y-%m-%d %H:%M:%S')",
}


def _is_fresh(dataset: str, run_time: str) -> str:
    return f"""EXISTS (FROM source_files WHERE dataset_name = '{dataset}'
        AND header_text IS NOT NULL AND modified_at >= TIMESTAMP '{run_time}' - INTERVAL 7 DAY)"""


def _silver_outcome(dataset: str, batch: str) -> str:
    is_fresh = _is_fresh(dataset, "1998-06-07")
    return f"""
        SELECT '{dataset}' AS dataset_name,
            CASE WHEN NOT {is_fresh} THEN 'stale' WHEN count(*) = 0 THEN 'empty' ELSE 'loaded' END
                AS status,
            nullif(count(*), 0) AS records_loaded, {WATERMARK_EXPRESSIONS[dataset]} AS max_value
        FROM {batch} WHERE {is_fresh}"""


def _gold_outcome(
    dataset: str, silver_table: str, batch: str, merged_table: str
) -> str:
    return f"""
        SELECT '{dataset}' AS dataset_name, rows_before, rows_after - rows_before AS rows_inserted,
            (SELECT count(*) FROM (FROM stored_{dataset} EXCEPT FROM {merged_table})) AS rows_updated,
            (SELECT count(*) FROM {silver_table}) - (SELECT count(*) FROM {batch}) AS rows_quarantined,
            rows_after
        FROM (SELECT (SELECT count(*) FROM stored_{dataset}) AS rows_before,
                     (SELECT count(*) FROM {merged_table}) AS rows_after)"""


def _ledger_row(layer: str, dataset: str, batch: str, table: str) -> str:
    required_datasets = WATERMARK_EXPRESSIONS if layer == "gold" else [dataset]
    return f"""
        SELECT '{layer}' AS layer, '{dataset}' AS dataset_name, {WATERMARK_EXPRESSIONS[dataset]} AS max_value,
            count(*) AS records_loaded, TIMESTAMP '1998-06-01' AS processing_time,
            (SELECT count(*) FROM {table}) AS table_rows
        FROM {batch} WHERE {" AND ".join(_is_fresh(name, "1998-06-01") for name in required_datasets)}
        HAVING count(*) > 0"""


MOVIES_TO_SILVER = f"SELECT * FROM {_SILVER_MOVIES}"
USERS_TO_SILVER = f"SELECT * FROM {_SILVER_USERS}"
RATINGS_TO_SILVER_WEEKLY = f"SELECT *, {MONTH_KEY} FROM {_SILVER_RATINGS}"
MOVIES_TO_GOLD = f"SELECT * FROM {_GOLD_MOVIES}"
USERS_TO_GOLD = f"SELECT * FROM {_GOLD_USERS}"
RATINGS_TO_GOLD_WEEKLY = f"SELECT *, {MONTH_KEY} FROM {_GOLD_RATINGS}"

RATINGS_INITIAL_LOAD = f"""
    SELECT *, {MONTH_KEY}
    FROM {rating_batch(DISTINCT_RATINGS, "rated_at <= TIMESTAMP '1997-09-28'")}"""

FIRST_WEEK_BY_MONTH = f"""
    SELECT {MONTH_KEY}, count(*) AS row_count, min(rated_at) AS first_at, max(rated_at) AS last_at
    FROM {DISTINCT_RATINGS}
    WHERE rated_at > TIMESTAMP '1997-09-28' AND rated_at < TIMESTAMP '1997-10-05'
    GROUP BY ALL"""

SILVER_LAYER_RUN = f"""
    {_silver_outcome("movies", _SILVER_MOVIES)}
    UNION ALL {_silver_outcome("users", _SILVER_USERS)}
    UNION ALL {_silver_outcome("ratings", _SILVER_WEEK)}"""

GOLD_LAYER_RUN = f"""
    {_gold_outcome("movies", _SILVER_MOVIES, _MOVIE_BATCH, _GOLD_MOVIES)}
    UNION ALL {_gold_outcome("users", _SILVER_USERS, _USER_BATCH, _GOLD_USERS)}
    UNION ALL {_gold_outcome("ratings", _GOLD_WEEK, _RATING_BATCH, _GOLD_RATINGS)}"""


def _quarantine_counts(
    dataset: str, source: str, key: str, fallback_reason: str = "NULL"
) -> str:
    return f"""
        SELECT '{dataset}' AS dataset_name, reason, count(*) AS row_count,
               count(DISTINCT ({key})) AS key_count
        FROM (SELECT *, CASE WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'key_conflict'
                             ELSE {fallback_reason} END AS reason FROM {source})
        WHERE reason IS NOT NULL GROUP BY reason"""


_BACKLOG = f"(FROM {DISTINCT_RATINGS} WHERE rated_at < TIMESTAMP '1998-05-31')"
_USER_REJECT_REASON = f"""CASE WHEN length(gender) > 1 THEN 'bad_gender'
    WHEN age IS NOT NULL AND {AGE} IS NULL THEN 'bad_age' END"""

QUARANTINE_SUMMARY = f"""
    {_quarantine_counts("movies", _SILVER_MOVIES, "item_id")}
    UNION ALL {_quarantine_counts("users", _SILVER_USERS, "user_id", _USER_REJECT_REASON)}
    UNION ALL {_quarantine_counts("ratings", _BACKLOG, RATING_KEY)}"""

_RUN_BATCH = rating_batch(_SILVER_RATINGS, _DUE_IN_GOLD)
_RUN_FACTS = upsert_batch("stored_ratings", _RUN_BATCH, RATING_KEY)

WEEKLY_RUN = f"""
    {_ledger_row("silver", "movies", _SILVER_MOVIES, _SILVER_MOVIES)}
    UNION ALL {_ledger_row("silver", "users", _SILVER_USERS, _SILVER_USERS)}
    UNION ALL {_ledger_row("silver", "ratings", _SILVER_WEEK, _SILVER_RATINGS)}
    UNION ALL {_ledger_row("gold", "movies", _MOVIE_BATCH, _GOLD_MOVIES)}
    UNION ALL {_ledger_row("gold", "users", _USER_BATCH, _GOLD_USERS)}
    UNION ALL {_ledger_row("gold", "ratings", _RUN_BATCH, _RUN_FACTS)}"""
