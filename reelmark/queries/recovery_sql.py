"""DuckDB SQL that computes the expected results for :mod:`reelmark.queries.recovery`."""

from reelmark.queries.shared_sql import (
    CORRECTED_RATINGS,
    DISTINCT_RATINGS,
    IN_DUE_WEEK,
    MONTH_KEY,
    RATING_KEY,
    FINITE_RATINGS,
    VALID_RATINGS,
    conforming_users,
    history_from_exports,
    after_watermark,
    rating_batch,
    rating_watermark,
    released_movies,
    unique_key_rows,
    start_of_week,
    upsert_batch,
    versioned_users,
)

RATINGS_BACKFILL = f"""
    WITH loaded AS (
        SELECT rated_at, count(*) OVER (PARTITION BY {RATING_KEY}) = 1 AS in_gold,
            CASE WHEN rated_at <= TIMESTAMP '1997-09-28' THEN TIMESTAMP '1997-09-28'
                 ELSE ({start_of_week("rated_at")} + 7)::TIMESTAMP END AS window_end
        FROM {DISTINCT_RATINGS} WHERE rated_at < TIMESTAMP '1998-05-31')
    SELECT window_end, count(*) AS silver_loaded, max(rated_at) AS silver_mark,
           count(*) FILTER (in_gold) AS gold_loaded, max(rated_at) FILTER (in_gold) AS gold_mark,
           sum(gold_loaded) OVER (ORDER BY window_end)::BIGINT AS gold_total
    FROM loaded GROUP BY window_end"""

_CATCH_UP_BATCH = rating_batch(
    DISTINCT_RATINGS, f"{after_watermark('gold')} AND rated_at < TIMESTAMP '1998-05-31'"
)

RATINGS_CATCH_UP = f"SELECT *, {MONTH_KEY} FROM {upsert_batch('stored_ratings', _CATCH_UP_BATCH, RATING_KEY)}"

RATINGS_LOAD_RESTART = f"""
    WITH loaded AS (
        SELECT rated_at,
            CASE WHEN rated_at <= TIMESTAMP '1997-09-28' THEN 1
                 WHEN rated_at < TIMESTAMP '1997-10-05' THEN 2 ELSE 3 END AS run_no
        FROM {DISTINCT_RATINGS} WHERE rated_at < TIMESTAMP '1997-10-12')
    SELECT run_no, max(rated_at) AS max_value, count(*) AS records_loaded,
           sum(count(*)) OVER (ORDER BY run_no)::BIGINT AS silver_rows
    FROM loaded GROUP BY run_no"""

USERS_CATCH_UP = f"""
    SELECT * FROM {versioned_users(conforming_users("user_exports", "user_id, exported_at"))}"""

_MOVIE_VALUES = "struct_pack(movie_title, release_date, imdb_url, primary_genre)"

MOVIES_CATCH_UP = f"""
    WITH steps AS (
        SELECT *, {_MOVIE_VALUES} IS DISTINCT FROM lag({_MOVIE_VALUES})
            OVER (PARTITION BY item_id ORDER BY exported_at NULLS FIRST) AS changed
        FROM (FROM stored_movies UNION ALL BY NAME FROM
            {unique_key_rows(released_movies("movie_exports", "exported_at"), "item_id, exported_at")}))
    SELECT item_id, movie_title, release_date, imdb_url, primary_genre,
           max(CASE WHEN changed THEN exported_at END) OVER (PARTITION BY item_id) AS last_updated
    FROM steps
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY exported_at DESC NULLS LAST) = 1"""

USER_HISTORY_REBUILD = history_from_exports("gender, age, occupation, zip_code")

MONTH_RESTATEMENT = f"""
    SELECT *, {MONTH_KEY} FROM stored_ratings WHERE month_key <> '1998-02'
    UNION ALL
    SELECT *, {MONTH_KEY} FROM {CORRECTED_RATINGS} WHERE month_key = '1998-02'"""

RATING_CORRECTIONS_UPSERT = f"""
    SELECT {RATING_KEY},
           CASE WHEN stored.user_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
           stored.rating AS old_rating, sent.rating AS new_rating
    FROM {CORRECTED_RATINGS} sent LEFT JOIN stored_ratings stored USING ({RATING_KEY})
    WHERE rated_at <= {rating_watermark("gold")} AND sent.rating IS DISTINCT FROM stored.rating"""

LATE_RATING_SPLIT = f"""
    SELECT *, NOT {after_watermark("silver")} AS is_late,
           CASE WHEN NOT {after_watermark("silver")}
               THEN date_diff('second', rated_at, {rating_watermark("silver")}) END AS seconds_behind
    FROM {VALID_RATINGS} WHERE received_at >= TIMESTAMP '1998-03-29'"""

_CORRECTED_WEEK = (
    f"(SELECT *, true AS in_batch FROM {CORRECTED_RATINGS} WHERE {IN_DUE_WEEK})"
)

MOVIE_SUMMARY_REFRESH = f"""
    SELECT item_id, (SELECT count(*) FROM {FINITE_RATINGS} s WHERE s.item_id = f.item_id) AS count_before,
           count(*) FILTER (isfinite(rating)) AS rating_count,
           avg(rating) FILTER (isfinite(rating)) AS mean_rating, count(in_batch) > 0 AS touched
    FROM {upsert_batch("stored_ratings", _CORRECTED_WEEK, RATING_KEY)} f GROUP BY item_id"""
