"""Test models against brute-force results on edge cases and for accuracy on held-out data."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from reelmark import schemas
from reelmark.models import segments
from reelmark.models.factors import FactorSettings, fit_factors
from reelmark.models.genres import infer_genres
from reelmark.models.recommendations import Recommender
from reelmark.models.similarity import find_nearest_movies
from reelmark.queries import learning
from reelmark.queries.inputs import read_input
from reelmark.queries.learning_sql import SIMILAR_MOVIES
from reelmark.runtime.scratch import Scratch
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, assert_same_rows, at, rows_of, run_sql

TIME = at("1998-01-01")
HOLDOUT_PREDICATE = "rated_at >= TIMESTAMP '1998-03-01'"


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def facts(frame):
    """Build a fact table from (user, movie) pairs."""
    return lambda pairs: frame([(*pair, None, TIME) for pair in pairs], schemas.RATINGS)


@pytest.fixture
def movies(frame):
    """Build a movie dimension from a mapping of ids to genres."""
    return lambda genres: frame(
        [(i, "", None, None, g) for i, g in genres.items()], schemas.MOVIES
    )


def query(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


@pytest.mark.parametrize(
    "busy", [[70], [70, 70], [60, 60, 45], [20] * 8, [40] * 12, [66] * 25]
)
def test_similar_movies_are_exact_with_skewed_user_activity(
    spark, scratch, tmp_path, busy
):
    rng = random.Random(0)
    like_counts = [*busy, *(rng.randrange(1, 6) for _ in range(80))]
    likes = [
        (u, i, 5.0, TIME)
        for u, n in enumerate(like_counts)
        for i in rng.sample(range(70), n)
    ]
    data_dir = write_tables(tmp_path, {"stored_ratings": likes})
    ratings_df = read_input(spark, data_dir, "stored_ratings")
    result = find_nearest_movies(
        ratings_df, scratch, likes_per_tile=4, movies_per_block=16
    )
    assert_matches_sql(result, data_dir, SIMILAR_MOVIES)


@pytest.mark.parametrize("popular_fans", [5, 100])
def test_similar_movies_with_null_ids_and_duplicates(
    spark, scratch, tmp_path, monkeypatch, popular_fans
):
    monkeypatch.setattr(
        "reelmark.models.similarity.POPULAR_FANS", popular_fans, raising=False
    )
    rng = random.Random(2)
    user_ids = [None, *range(25)]
    item_ids = [None, *range(20)]
    likes = [
        (u, i, 5.0, TIME)
        for u in user_ids
        for i in rng.sample(item_ids, rng.randint(1, 8))
    ]
    unrated = [(1, 30, None, TIME), (2, 30, float("nan"), TIME)]
    data_dir = write_tables(tmp_path, {"stored_ratings": likes + likes[::3] + unrated})
    ratings_df = read_input(spark, data_dir, "stored_ratings")
    assert_matches_sql(
        find_nearest_movies(ratings_df, scratch, likes_per_tile=3),
        data_dir,
        SIMILAR_MOVIES,
    )
    assert find_nearest_movies(ratings_df.limit(0), scratch).isEmpty()


def test_similar_movies_are_exact_with_over_64_heavy_users(spark, scratch, tmp_path):
    rng = random.Random(1)
    likes = [(u, i, 5.0, TIME) for u in range(70) for i in rng.sample(range(300), 200)]
    data_dir = write_tables(tmp_path, {"stored_ratings": likes})
    result = find_nearest_movies(read_input(spark, data_dir, "stored_ratings"), scratch)
    assert_matches_sql(result, data_dir, SIMILAR_MOVIES)


def test_user_weights_match_ridge_regression_solution(frame, scratch):
    rng = random.Random(1)
    ratings = [(n % 6, rng.randrange(9), rng.random() * 5, TIME) for n in range(80)]
    settings = FactorSettings(
        rank=3, iterations=1, bias_penalty=2.0, factor_penalty=0.5
    )
    model = fit_factors(frame(ratings, schemas.RATINGS), 2.5, settings, scratch)

    movie_weights = dict(rows_of(model.movies, "item_id", "weights"))
    for user, weights in rows_of(model.users, "user_id", "weights"):
        user_samples = [
            (movie_weights[item], rating) for u, item, rating, _ in ratings if u == user
        ]
        x = np.array([[1, *movie_vector[1:]] for movie_vector, _ in user_samples])
        y = np.array(
            [rating - 2.5 - movie_vector[0] for movie_vector, rating in user_samples]
        )
        solution = np.linalg.solve(x.T @ x + np.diag([2.0, 0.5, 0.5, 0.5]), x.T @ y)
        assert weights == pytest.approx(solution)


@pytest.mark.parametrize(
    ("tables", "error_ratio"), [("sf0.01", 0.92), ("made-up-1", 1.5)]
)
def test_prediction_error_on_held_out_ratings(spark, table_folder, tables, error_ratio):
    data_dir = table_folder(tables)
    holdout = query(
        data_dir,
        f"""WITH used AS (FROM stored_ratings WHERE rating BETWEEN 0.5 AND 5),
            training AS (FROM used WHERE NOT {HOLDOUT_PREDICATE})
        SELECT used.*, coalesce(mean, (SELECT avg(rating) FROM training)) AS baseline,
               mean IS NULL OR user_id NOT IN (SELECT user_id FROM training) AS is_cold
        FROM used LEFT JOIN (SELECT item_id, avg(rating) AS mean FROM training GROUP BY ALL)
        USING (item_id) WHERE {HOLDOUT_PREDICATE}""",
    )
    predictions = learning.predict_ratings(spark, data_dir).toArrow().to_pandas()
    joined = predictions.merge(holdout)
    assert len(joined) == len(predictions) == len(holdout)
    assert joined.predicted.between(0.5, 5).all()
    errors = [
        np.linalg.norm(joined[column] - joined.rating)
        for column in ("predicted", "baseline")
    ]
    assert errors[0] <= error_ratio * errors[1]


def test_recommendations_match_brute_force_scoring(facts, movies, scratch):
    rng = random.Random(2)
    genres = {item: rng.choice(["A", "B", "C", None]) for item in range(60)}
    rating_counts = [59, 55, *(rng.randrange(1, 15) for _ in range(40))]
    rated_items = {
        user: set(rng.sample(range(59), n)) for user, n in enumerate(rating_counts)
    }
    pairs = [(user, item) for user, items in rated_items.items() for item in items]
    # Movie 59 has no ratings, and user 99 has rated only a movie missing from the dimension.
    recommender = Recommender(facts([*pairs * 2, (99, 1000)]), movies(genres), scratch)
    item_counts = Counter(i for _, i in pairs)
    genre_counts = Counter(genres[i] for _, i in pairs)

    def get_top_scores(score_fn):
        for user, items in (rated_items | {99: set()}).items():
            scores = sorted(
                (score_fn(items, item) for item in item_counts.keys() - items),
                reverse=True,
            )
            yield from (
                (user, rank, value) for rank, value in enumerate(scores[:10], 1)
            )

    def compute_personalized_score(items, item):
        same_genre_count = sum(genres[other] == genres[item] for other in items)
        return (
            item_counts[item]
            * (same_genre_count / genre_counts[genres[item]] + 5 / len(pairs))
            / (len(items) + 5)
        )

    for result, score_fn in (
        (recommender.personal().toArrow(), compute_personalized_score),
        (recommender.popular().toArrow(), lambda _, item: float(item_counts[item])),
    ):
        assert_same_rows(
            rows_of(result, "user_id", "rank_no", "score"), get_top_scores(score_fn)
        )
        recommended_pairs = rows_of(result, "user_id", "item_id")
        assert len(set(recommended_pairs) - set(pairs)) == len(recommended_pairs)


def test_recommendations_beat_popularity_baseline_on_held_out_ratings(
    spark, table_folder
):
    data_dir = table_folder("sf0.01")
    baseline_sql = f"""
        WITH seen AS (SELECT DISTINCT user_id, item_id FROM stored_ratings WHERE NOT {HOLDOUT_PREDICATE}),
        stock AS (SELECT item_id, count(*) AS fans
                  FROM seen SEMI JOIN stored_movies USING (item_id) GROUP BY ALL)
        SELECT user_id, item_id FROM (FROM (SELECT DISTINCT user_id FROM seen), stock)
        ANTI JOIN seen USING (user_id, item_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fans DESC, item_id) <= 10"""
    holdout = run_sql(
        data_dir,
        f"SELECT user_id, item_id FROM stored_ratings WHERE {HOLDOUT_PREDICATE}",
    )

    def count_hits(recommendations):
        return len(
            set(rows_of(recommendations, "user_id", "item_id")) & set(rows_of(holdout))
        )

    assert count_hits(learning.recommend_movies(spark, data_dir)) > count_hits(
        run_sql(data_dir, baseline_sql)
    )


@pytest.mark.parametrize("tables", ["sf0.01", "made-up-1"])
def test_segments_reduce_variance_and_report_exact_centroid_distances(
    spark, table_folder, tables
):
    data_dir = table_folder(tables)
    ratings = query(
        data_dir,
        "FROM stored_ratings JOIN stored_movies USING (item_id) WHERE primary_genre <> ''",
    )
    counts = pd.crosstab(ratings.user_id, ratings.primary_genre)
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = learning.user_taste_segments(spark, data_dir).toArrow().to_pandas()
    result = result.set_index("user_id").sort_index()
    assert result.row_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.segment) == set(range(5))
    offsets = profiles - profiles.groupby(result.segment).transform("mean")
    assert list(result.distance) == pytest.approx(
        np.linalg.norm(offsets, axis=1), abs=1e-7
    )
    assert (result.distance**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_identical_profiles_share_segment_and_rare_profiles_are_separated(
    facts, movies, scratch, kinds
):
    majority_pairs = [
        (user, 1) for user in range(100, 300) for _ in range(10 + user % 2)
    ]
    rare_pairs = [
        (user, item) for user in range(1, kinds) for item in [1] * 500 + [2] * user
    ]
    segments_df = segments.assign_segments(
        facts(majority_pairs + rare_pairs), movies({1: "A", 2: "B"}), scratch
    )
    assignments = {
        (min(u, 100), segment)
        for u, segment in rows_of(segments_df, "user_id", "segment")
    }
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


def test_rare_genres_separate_segments_with_high_genre_cardinality(
    facts, movies, scratch
):
    generalist_pairs = [(user, item) for user in range(100, 130) for item in range(300)]
    niche_pairs = [
        (user, item)
        for user in range(4)
        for item in [user] + [300 + user // 2] * (20 + user)
    ]
    movies_df = movies({item: f"genre {item}" for item in range(302)})
    segments_df = segments.assign_segments(
        facts(generalist_pairs + niche_pairs), movies_df, scratch, segments=3
    )
    first, second, third, fourth, generalist, *_ = (
        s for _, s in rows_of(segments_df, "user_id", "segment")
    )
    assert first == second != third == fourth
    assert generalist not in (first, third)


def test_genre_inference_accuracy_on_held_out_movies(spark, table_folder):
    data_dir = table_folder("sf0.01")
    targets_sql = """SELECT item_id, nullif(primary_genre, '') AS genre FROM stored_movies
        WHERE genre IS NULL OR release_date >= '1996-01-01'"""
    result = learning.infer_missing_genres(spark, data_dir).toArrow()
    assert rows_of(result, "item_id", "known_genre") == rows_of(
        run_sql(data_dir, targets_sql)
    )
    holdout = result.to_pandas().dropna(subset="known_genre")
    assert len(holdout) >= 50
    assert (holdout.known_genre == holdout.predicted_genre).mean() >= 0.6


def test_genre_inference_uses_rater_history_and_falls_back_to_majority_genre(
    facts, movies, scratch
):
    labelled_df = movies({1: "A", 2: "A", 3: "B"})
    targets_df = movies({4: None, 5: None})
    ratings_df = facts(
        [(user, item) for user in range(60) for item in ((1, 2), (3, 4))[user % 2]]
    )
    odds = 1.3**30 / 2
    inferred_df = infer_genres(labelled_df, targets_df, ratings_df, scratch)
    expected = [(4, "B", odds / (odds + 1)), (5, "A", 2 / 3)]
    assert_same_rows(
        rows_of(inferred_df, "item_id", "predicted_genre", "confidence"), expected
    )

    untrained_df = infer_genres(movies({}), targets_df, ratings_df, scratch)
    assert rows_of(untrained_df, "predicted_genre", "confidence") == [(None, None)] * 2
