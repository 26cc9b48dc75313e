"""DuckDB SQL that computes the expected results of :mod:`reelmark.queries.analytics`."""

from reelmark.queries.shared_sql import (
    MONTH_KEY,
    FINITE_RATINGS,
    fill_unknown,
    start_of_week,
)

_GENRE = f"{fill_unknown('primary_genre')} AS genre"

RATINGS_POINT_IN_TIME = """
    SELECT user_id, item_id, rated_at, rating, movie_title, primary_genre,
           gender, age, occupation, zip_code, valid_from,
           coalesce(rated_at >= valid_from AND coalesce(rated_at < valid_to, true), false)
               AS in_period
    FROM stored_ratings LEFT JOIN stored_users USING (user_id)
    LEFT JOIN stored_movies USING (item_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id, rated_at
        ORDER BY CASE WHEN valid_from <= rated_at THEN valid_from END DESC NULLS LAST, valid_from
    ) = 1"""

AUDIENCE_CUBE = f"""
    WITH ratings AS (
        SELECT user_id, rating, {_GENRE}, {fill_unknown("gender")} AS gender,
            CASE WHEN age < 18 THEN '<18' WHEN age < 30 THEN '18-29' WHEN age < 50 THEN '30-49'
                 WHEN age >= 50 THEN '50+' ELSE 'Unknown' END AS age_band,
            {fill_unknown("occupation")} AS occupation
        FROM ({RATINGS_POINT_IN_TIME}) WHERE isfinite(rating))
    SELECT grouping(r.genre, r.gender, r.age_band, r.occupation)::INTEGER AS rollup_level,
           coalesce(r.genre, 'ALL') AS genre, coalesce(r.gender, 'ALL') AS gender,
           coalesce(r.age_band, 'ALL') AS age_band, coalesce(r.occupation, 'ALL') AS occupation,
           count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
           avg(rating) AS mean_rating
    FROM ratings r GROUP BY CUBE (r.genre, r.gender, r.age_band, r.occupation)
    HAVING count(*) > 0"""

USER_HEADCOUNT_BY_MONTH = f"""
    WITH holding AS (
        SELECT moment::DATE AS as_of, {fill_unknown("occupation")} AS occupation, age
        FROM generate_series(TIMESTAMP '1997-10-01', TIMESTAMP '1998-06-01', INTERVAL 1 MONTH)
            firsts(moment)
        JOIN stored_users ON valid_from <= moment AND coalesce(valid_to > moment, true)
        QUALIFY row_number() OVER (PARTITION BY moment, user_id ORDER BY valid_from DESC) = 1)
    SELECT as_of, occupation, count(*) AS user_count, avg(age) AS mean_age
    FROM holding GROUP BY ALL"""

COHORT_RETENTION = """
    WITH activity AS (
        SELECT user_id, rated_at,
               date_trunc('month', min(rated_at) OVER (PARTITION BY user_id)) AS cohort
        FROM stored_ratings
    ), sizes AS (
        SELECT cohort, count(DISTINCT user_id) AS cohort_size,
               date_diff('month', cohort, (SELECT max(rated_at) FROM stored_ratings)) AS last_offset
        FROM activity GROUP BY cohort
    ), cells AS (
        SELECT cohort, cohort_size, unnest(generate_series(0, last_offset)) AS n FROM sizes)
    SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, n::INTEGER AS month_offset, cohort_size,
           count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
    FROM cells c LEFT JOIN activity a
        ON a.cohort = c.cohort AND date_diff('month', a.cohort, rated_at) = n
    GROUP BY c.cohort, n, cohort_size"""

RATING_SESSIONS = """
    WITH gaps AS (
        SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
                           > INTERVAL 1800 SECOND, true) AS opens
        FROM stored_ratings
    ), numbered AS (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY rated_at)::INTEGER
            AS session_no
        FROM gaps)
    SELECT user_id, session_no, min(rated_at) AS started_at, max(rated_at) AS ended_at,
           count(*) AS row_count, count(DISTINCT item_id) AS movie_count,
           avg(rating) FILTER (isfinite(rating)) AS mean_rating
    FROM numbered GROUP BY ALL"""

LATEST_USER_RATINGS = f"""
    SELECT user_id, item_id, arg_max(s.rating, s.rated_at) AS rating, max(s.rated_at) AS rated_at,
           arg_min(s.rating, s.rated_at) AS first_rating, min(s.rated_at) AS first_rated_at,
           count(*) AS times_rated
    FROM {FINITE_RATINGS} s GROUP BY ALL"""

MOVIE_RATING_SUMMARY = f"""
    SELECT item_id, movie_title, count(rating) AS rating_count,
           count(DISTINCT user_id) AS user_count, avg(rating) AS mean_rating,
           median(rating) AS median_rating, avg((rating >= 4)::INTEGER) AS liked_share,
           max(rated_at) AS last_rated_at
    FROM stored_movies LEFT JOIN {FINITE_RATINGS} USING (item_id) GROUP BY ALL"""

TOP_MOVIES_PER_GENRE = f"""
    WITH rated AS (
        SELECT {_GENRE}, item_id, movie_title, count(*) AS user_count, avg(rating) AS mean_rating
        FROM ({LATEST_USER_RATINGS}) JOIN stored_movies USING (item_id)
        GROUP BY ALL HAVING count(*) >= 5)
    SELECT genre, row_number() OVER (
               PARTITION BY genre ORDER BY round(mean_rating, 9) DESC, user_count DESC, item_id
           )::INTEGER AS rank_no, item_id, movie_title, user_count, mean_rating
    FROM rated QUALIFY rank_no <= 10"""

GENRE_MONTH_TREND = f"""
    WITH cells AS (
        SELECT {_GENRE}, {MONTH_KEY}, year(rated_at) * 12 + month(rated_at) AS month_no,
               count(*) AS rating_count, count(DISTINCT user_id) AS user_count, sum(rating) AS total
        FROM {FINITE_RATINGS} LEFT JOIN stored_movies USING (item_id) GROUP BY ALL)
    SELECT genre, month_key, rating_count, user_count, total / rating_count AS mean_rating,
        rating_count / sum(rating_count) OVER (PARTITION BY month_key) AS month_share,
        (SELECT coalesce(max(rating_count), 0) FROM cells p
         WHERE p.genre = c.genre AND p.month_no = c.month_no - 1) AS previous_count,
        (SELECT sum(total) / sum(rating_count) FROM cells p
         WHERE p.genre = c.genre AND c.month_no - p.month_no BETWEEN 0 AND 2) AS rolling_mean
    FROM cells c"""

WEEKLY_TRENDING_MOVIES = f"""
    WITH weekly AS (
        SELECT {start_of_week("rated_at")} AS week_start, item_id, count(DISTINCT user_id) AS user_count
        FROM stored_ratings GROUP BY ALL
    ), compared AS (
        SELECT w.*, coalesce(p.user_count, 0) AS previous_count,
               w.user_count - previous_count AS gain
        FROM weekly w LEFT JOIN weekly p
            ON p.item_id = w.item_id AND p.week_start = w.week_start - 7)
    SELECT week_start, row_number() OVER (
               PARTITION BY week_start ORDER BY gain DESC, user_count DESC, item_id
           )::INTEGER AS rank_no, item_id, movie_title, user_count, previous_count, gain
    FROM compared LEFT JOIN stored_movies USING (item_id) WHERE gain > 0 QUALIFY rank_no <= 10"""
