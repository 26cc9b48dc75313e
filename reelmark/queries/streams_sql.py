"""DuckDB SQL that computes the expected results for :mod:`reelmark.queries.streams`."""

from reelmark.queries.shared_sql import (
    CORRECTED_RATINGS,
    DISTINCT_RATINGS,
    MONTH_KEY,
    RATING_KEY,
    VALID_RATINGS,
    history_from_exports,
    fill_unknown,
    released_movies,
    unique_key_rows,
    start_of_week,
    upsert_batch,
)

STREAM_RATINGS_TO_SILVER = f"SELECT *, {MONTH_KEY} FROM {DISTINCT_RATINGS}"

STREAM_RATINGS_TO_GOLD = f"""
    SELECT *, {MONTH_KEY} FROM {upsert_batch("stored_ratings", CORRECTED_RATINGS, RATING_KEY)}"""

STREAM_WEEKLY_STATS = f"""
    SELECT {start_of_week("rated_at")} AS week_start, {start_of_week("rated_at")} + 7 AS week_end,
           count(*) AS row_count, max(rated_at) AS max_rated_at
    FROM {VALID_RATINGS} GROUP BY ALL"""

STREAM_LATE_SPLIT = f"""
    WITH arrived AS (
        SELECT {start_of_week("received_at")} AS week_start, rated_at, rated_at > received_at AS is_future
        FROM {VALID_RATINGS}
    ), marks AS (
        SELECT week_start, (SELECT max(rated_at) FROM arrived a
                            WHERE a.week_start < w.week_start AND NOT is_future) AS mark_before
        FROM (SELECT DISTINCT week_start FROM arrived) w
    ), judged AS (
        SELECT *, NOT is_future AND coalesce(rated_at > mark_before, true) AS is_fresh
        FROM arrived JOIN marks USING (week_start))
    SELECT week_start, mark_before, count(*) FILTER (is_fresh) AS fresh_count,
           count(*) FILTER (NOT is_fresh AND NOT is_future) AS late_count,
           count(*) FILTER (is_future) AS future_count,
           greatest(mark_before, max(rated_at) FILTER (is_fresh)) AS mark_after
    FROM judged GROUP BY week_start, mark_before"""

STREAM_GENRE_ACTIVITY = f"""
    SELECT rated_at::DATE AS rated_date, {fill_unknown("primary_genre")} AS genre,
           count(*) AS rating_count, avg(rating) AS mean_rating
    FROM {DISTINCT_RATINGS} LEFT JOIN stored_movies USING (item_id)
    WHERE isfinite(rating) GROUP BY ALL"""

STREAM_USER_HISTORY = history_from_exports("occupation, zip_code")

_LATEST_MOVIES = f"""(
    SELECT * EXCLUDE (exported_at)
    FROM {unique_key_rows(released_movies("movie_exports"), "item_id, exported_at")}
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY exported_at DESC) = 1)"""

STREAM_MOVIE_UPSERT = (
    f"SELECT * FROM {upsert_batch('stored_movies', _LATEST_MOVIES, 'item_id')}"
)
