"""Biased matrix factorisation: global mean + movie and user biases + latent factor dot product.

The model is fitted by alternating ridge regressions. Their normal equations are plain sums, which
Spark partially aggregates before each shuffle. So, unlike in MLlib's ALS, no task has to hold all
ratings of a popular movie, and 64-bit ids are supported.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.operators.edges import PartitionedEdges
from reelmark.runtime.scratch import Scratch

_INIT_SCALE = 0.5


@dataclass(frozen=True)
class FactorSettings:
    """Training hyperparameters. With a ``rank`` of 0 only the biases are learned."""

    rank: int = 4
    iterations: int = 3
    bias_penalty: float = 3.0
    factor_penalty: float = 8.0


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. Both tables have ``rating_count`` and ``weights``: bias, then factors."""

    mean: float
    rank: int
    movies: DataFrame
    users: DataFrame

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Add ``estimate`` and ``is_cold``. Weights of a cold-start user or movie count as zero."""
        user = F.col("user_weights")
        movie = F.col("movie_weights")
        users = self.users.select("user_id", F.col("weights").alias("user_weights"))
        movies = self.movies.select("item_id", F.col("weights").alias("movie_weights"))
        joined = pairs.join(users, "user_id", "left").join(movies, "item_id", "left")
        terms = [
            user[0],
            movie[0],
            *(user[n] * movie[n] for n in range(1, self.rank + 1)),
        ]
        estimate = sum(
            (F.coalesce(term, F.lit(0.0)) for term in terms), F.lit(self.mean)
        )
        is_cold = user.isNull() | movie.isNull()
        return joined.select(
            *pairs.columns, estimate.alias("estimate"), is_cold.alias("is_cold")
        )


def fit_factors(
    ratings: DataFrame, mean: float, settings: FactorSettings, scratch: Scratch
) -> FactorModel:
    """Fit by alternating least squares. Each iteration updates movie weights, then user weights."""
    regression = _RidgeRegression(mean, settings)
    rating_count = ratings.count()
    with_user_weights = ratings.withColumn("weights", _initial_weights(settings.rank))
    with (
        PartitionedEdges(
            ratings, "item_id", ["user_id", "rating"], rating_count
        ) as by_movie,
        PartitionedEdges(
            ratings, "user_id", ["item_id", "rating"], rating_count
        ) as by_user,
    ):
        for iteration in range(1, settings.iterations + 1):
            movies = regression.fit(with_user_weights, "item_id")
            if iteration == settings.iterations:
                movies = scratch.stage(movies)
            users = scratch.stage(
                regression.fit(by_movie.join(movies, "rating_count"), "user_id")
            )
            with_user_weights = by_user.join(users, "rating_count")
    return FactorModel(mean, settings.rank, movies, users)


def _initial_weights(rank: int) -> Column:
    """Return a zero bias and hash-based factors, which stay the same if a task is recomputed."""
    factors = (F.hash("user_id", F.lit(n)) / 2**31 * _INIT_SCALE for n in range(rank))
    return F.array(F.lit(0.0), *factors)


class _RidgeRegression:
    """Ridge regression that solves for user or movie ``weights`` with the other side held fixed."""

    def __init__(self, mean: float, settings: FactorSettings) -> None:
        size = settings.rank + 1
        fixed = F.col("weights")
        penalties = [settings.bias_penalty] + [settings.factor_penalty] * settings.rank
        # The target is appended to the features, so their products also give the right-hand side.
        terms = [
            F.lit(1.0),
            *(fixed[n] for n in range(1, size)),
            F.col("rating") - mean - fixed[0],
        ]
        cells = list(combinations_with_replacement(range(size + 1), 2))[:-1]
        self._sums = [
            (F.sum(terms[i] * terms[j]) + (penalties[i] if i == j else 0.0)).alias(
                f"a{i}_{j}"
            )
            for i, j in cells
        ]

        def a(i: int, j: int) -> Column:
            return F.col(f"a{i}_{j}")

        # Gaussian elimination on the upper triangle; a positive definite system needs no pivoting.
        self._steps = [
            {
                f"a{i}_{j}": a(i, j) - a(p, i) * a(p, j) / a(p, p)
                for i, j in cells
                if i > p
            }
            for p in range(size - 1)
        ]
        for i in reversed(range(size)):
            solved_terms = sum(a(i, j) * F.col(f"w{j}") for j in range(i + 1, size))
            self._steps.append({f"w{i}": (a(i, size) - solved_terms) / a(i, i)})
        self._weights = F.array(*(f"w{i}" for i in range(size))).alias("weights")

    def fit(self, ratings: DataFrame, key: str) -> DataFrame:
        """Return ``rating_count`` and the fitted ``weights`` for each key."""
        system = ratings.groupBy(key).agg(
            F.count("*").alias("rating_count"), *self._sums
        )
        for step in self._steps:
            system = system.withColumns(step)
        return system.select(key, "rating_count", self._weights)
