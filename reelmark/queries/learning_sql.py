"""DuckDB SQL for the expected results of the exact queries in :mod:`reelmark.queries.learning`."""

from reelmark.queries.shared_sql import FINITE_RATINGS

_ITERATIONS = range(1, 11)

_LIKES = f"""(
    SELECT *, count(*) OVER (PARTITION BY item_id) AS fans,
           count(*) OVER (PARTITION BY user_id) AS activity
    FROM (SELECT DISTINCT user_id, item_id FROM {FINITE_RATINGS} WHERE rating >= 4))"""

SIMILAR_MOVIES = f"""
    WITH likes AS {_LIKES}, pairs AS (
        SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common_users,
               count(*) / sqrt(a.fans * b.fans) AS similarity
        FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id
        GROUP BY a.item_id, b.item_id, a.fans, b.fans HAVING count(*) >= 2)
    SELECT item_id, row_number() OVER (
               PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id
           )::INTEGER AS rank_no, similar_item_id, common_users, similarity
    FROM pairs QUALIFY rank_no <= 10"""

DUPLICATE_MOVIE_GROUPS = """
    WITH RECURSIVE links AS (
        SELECT a.item_id, b.item_id AS other FROM stored_movies a JOIN stored_movies b
            ON a.imdb_url = b.imdb_url AND a.imdb_url <> ''
        UNION
        SELECT a.item_id, b.item_id FROM stored_movies a JOIN stored_movies b
            ON a.release_date = b.release_date AND lower(a.movie_title) = lower(b.movie_title)
           AND a.movie_title <> ''
    ), reached AS (
        SELECT item_id, item_id AS other FROM stored_movies
        UNION
        SELECT r.item_id, l.other FROM reached r JOIN links l ON l.item_id = r.other
    ), members AS (
        SELECT item_id, min(other) AS group_id,
               (SELECT count(*) FROM stored_ratings s WHERE s.item_id = r.item_id) AS ratings
        FROM reached r GROUP BY item_id)
    SELECT item_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
           sum(ratings) OVER (PARTITION BY group_id)::BIGINT AS group_ratings
    FROM members"""


def _bias_step(n: int) -> str:
    return f"""
        movies_{n} AS MATERIALIZED (
            SELECT item_id, sum(rating - mean - bias) / (count(*) + 10) AS bias
            FROM ratings JOIN users_{n - 1} USING (user_id) GROUP BY item_id),
        users_{n} AS MATERIALIZED (
            SELECT user_id, sum(rating - mean - bias) / (count(*) + 10) AS bias
            FROM ratings JOIN movies_{n} USING (item_id) GROUP BY user_id)"""


BIAS_ADJUSTED_MOVIE_SCORES = f"""
    WITH ratings AS MATERIALIZED (
        SELECT *, avg(rating) OVER () AS mean FROM stored_ratings WHERE rating BETWEEN 0.5 AND 5),
    users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM ratings),
    {",".join(map(_bias_step, _ITERATIONS))}
    SELECT item_id, count(*) AS rating_count, avg(rating) AS mean_rating,
           any_value(mean + bias) AS adjusted_score
    FROM ratings JOIN movies_10 USING (item_id) GROUP BY item_id"""


def _walk_step(n: int) -> str:
    return f"""
        scores_{n} AS MATERIALIZED (
            SELECT item_id, 0.85 * sum(total / activity) + 0.15 * any_value(start) AS score
            FROM likes JOIN starts USING (item_id) JOIN (
                SELECT user_id, sum(score / fans) AS total
                FROM likes JOIN scores_{n - 1} USING (item_id) GROUP BY user_id) USING (user_id)
            GROUP BY item_id)"""


GENRE_FAN_WALK_SCORES = f"""
    WITH likes AS MATERIALIZED {_LIKES},
    starts AS MATERIALIZED (
        SELECT item_id, fans AS like_count, coalesce(primary_genre = 'Drama', false) AS is_start,
               is_start::INTEGER / nullif(sum(is_start::INTEGER) OVER (), 0) AS start
        FROM (SELECT DISTINCT item_id, fans FROM likes) LEFT JOIN stored_movies USING (item_id)),
    scores_0 AS (SELECT item_id, start AS score FROM starts),
    {",".join(map(_walk_step, _ITERATIONS))}
    SELECT item_id, like_count, is_start, score
    FROM starts JOIN scores_10 USING (item_id) WHERE start IS NOT NULL"""
