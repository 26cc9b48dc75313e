"""Recommendations from each user's genre preferences and each movie's popularity within its genre.

A score is the probability that the user rates this movie next: their smoothed share of its genre
times its share of that genre's audience. The ranking is the same for all users within a genre, and
likewise across the genres they have never rated. The exact top-k can therefore be read from a few
shared popularity rankings (the ``shelf`` column), one per genre and one for all movies, which
avoids a cross join of users with the catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.logic import null_to_zero
from reelmark.functions.text import fill_unknown
from reelmark.operators.keys import skew_join
from reelmark.operators.ranking import top_k, with_position
from reelmark.runtime.scratch import Scratch

# This sentinel cannot collide with a genre, since empty genres are labelled as unknown.
_ALL_MOVIES = ""
_POSITIONS_PER_ROW = 4096


class Recommender:
    """Recommends the ``top`` highest-scoring catalogue movies to each user in a rating history."""

    def __init__(
        self, history: DataFrame, movies: DataFrame, scratch: Scratch, top: int = 10
    ) -> None:
        self._top = top
        genres = movies.select(
            "item_id", fill_unknown(F.col("primary_genre")).alias("genre")
        )
        pairs = history.select("user_id", "item_id").distinct()
        self._seen = scratch.stage(pairs.join(genres, "item_id", "left"))

        # The first `seen + top` positions of a ranking always contain enough unseen movies,
        # where `seen` is the number of movies in it that the user has already rated.
        ranking_key = F.explode(F.array("genre", F.lit(_ALL_MOVIES))).alias("shelf")
        interactions = self._seen.select("user_id", "genre", ranking_key).dropna(
            subset="shelf"
        )
        prefs = interactions.groupBy("user_id", "shelf").agg(
            F.count("genre").alias("seen")
        )
        self._tastes = scratch.stage(prefs).withColumn(
            "last_position", F.col("seen") + top - 1
        )
        max_position = self._tastes.agg(F.max("last_position")).first()[0]

        counts = self._seen.dropna().groupBy("item_id", "genre").count()
        items = scratch.stage(
            counts.select("item_id", F.col("count").alias("fans"), ranking_key)
        )
        rankings = with_position(items, ["shelf"], [F.desc("fans"), "item_id"], scratch)
        self._shelves = scratch.stage(rankings.where(F.col("position") <= max_position))
        self._shelf_sizes = items.groupBy("shelf").agg(
            F.sum("fans").alias("shelf_fans")
        )

    def personal(self, smoothing: float = 5.0) -> DataFrame:
        """Return each user's highest-scoring unseen movies.

        ``smoothing`` adds that many pseudo-counts to each history, weighted by overall popularity.
        """
        total_fans = self._shelf_sizes.agg(F.max("shelf_fans")).first()[0] or 1
        window = Window.partitionBy("user_id")
        is_genre = F.col("shelf") != _ALL_MOVIES
        affinity = F.when(is_genre, F.col("seen") / F.col("shelf_fans")).otherwise(0.0)
        weight = (affinity + smoothing / total_fans) / (
            F.max("seen").over(window) + smoothing
        )
        # The score at `last_position` is a lower bound: one ranking yields enough movies to meet it.
        cutoffs = self._shelves.select(
            "shelf", F.col("position").alias("last_position"), "fans"
        )
        prefs = (
            skew_join(self._tastes, self._shelf_sizes, "shelf", "inner")
            .join(cutoffs, ["shelf", "last_position"], "left")
            .withColumn("weight", weight)
            .withColumn(
                "floor", F.max(F.col("weight") * null_to_zero("fans")).over(window)
            )
        )
        candidates = self._offers(prefs.drop("fans")).where(
            F.col("score") >= F.col("floor")
        )
        candidates = candidates.groupBy("user_id", "item_id").agg(
            F.max("score").alias("score")
        )
        return self._best_unseen(candidates)

    def popular(self) -> DataFrame:
        """Return the most popular unseen movies for each user, as a baseline."""
        prefs = self._tastes.where(F.col("shelf") == _ALL_MOVIES)
        return self._best_unseen(self._offers(prefs.withColumn("weight", F.lit(1.0))))

    def _offers(self, prefs: DataFrame) -> DataFrame:
        candidates = _explode_positions(prefs).join(
            self._shelves, ["shelf", "position"]
        )
        return candidates.withColumn("score", F.col("weight") * F.col("fans"))

    def _best_unseen(self, candidates: DataFrame) -> DataFrame:
        unseen = candidates.join(self._seen, ["user_id", "item_id"], "left_anti")
        ranked = top_k(unseen, ["user_id"], [F.desc("score"), "item_id"], self._top)
        return ranked.select("user_id", "rank_no", "item_id", "score")


def count_hits(recommendations: DataFrame, holdout_ratings: DataFrame) -> int:
    """Count the recommendations that the user went on to rate in the holdout set."""
    rated = holdout_ratings.select("user_id", "item_id").distinct()
    return recommendations.join(rated, rated.columns, "left_semi").count()


def _explode_positions(df: DataFrame) -> DataFrame:
    """Emit a row per ``position`` up to ``last_position``, rebalancing long ranges across tasks."""
    starts = F.explode(F.sequence(F.lit(0), "last_position", F.lit(_POSITIONS_PER_ROW)))
    block = F.sequence(
        "start", F.least(F.col("start") + _POSITIONS_PER_ROW - 1, "last_position")
    )
    blocks = df.withColumn("start", starts).hint("rebalance")
    return blocks.withColumn("position", F.explode(block))
