"""Naive Bayes classification of a movie's genre from its raters' genre preferences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.logic import null_to_zero
from reelmark.operators.keys import get_latest_per_key
from reelmark.runtime.scratch import Scratch


def infer_genres(
    labelled: DataFrame,
    targets: DataFrame,
    facts: DataFrame,
    scratch: Scratch,
    smoothing: float = 10.0,
) -> DataFrame:
    """Add ``predicted_genre`` and its posterior ``confidence`` to the target movies.

    Each rater is evidence for the genres that they rate more often than users in general, after
    adding ``smoothing`` pseudo-counts that follow the overall genre distribution. An unrated movie
    gets the most common genre. Both columns are null only if no movie is labelled.
    """
    labels = labelled.select("item_id", F.col("primary_genre").alias("genre"))
    pairs = scratch.stage(facts.select("user_id", "item_id").distinct())
    rater_counts = pairs.groupBy("item_id").agg(F.count("*").alias("audience"))
    genres = labels.join(rater_counts, "item_id", "left").groupBy("genre")
    genres = genres.agg(
        F.count("*").alias("movies"), F.sum(null_to_zero("audience")).alias("audience")
    )
    genres = scratch.stage(genres)
    total_movies, total_audience, most_common = genres.agg(
        F.sum("movies"), F.sum("audience"), F.max(F.struct("movies", "genre"))
    ).first()
    if most_common is None:
        null = F.lit(None)
        null_cols = {
            "predicted_genre": null.cast("string"),
            "confidence": null.cast("double"),
        }
        return targets.withColumns(null_cols)

    # A genre that a user never rated gets zero evidence, so only rated genres need a row.
    counts = (
        pairs.join(labels, "item_id")
        .groupBy("user_id", "genre")
        .count()
        .join(genres, "genre")
    )
    evidence = F.log1p(
        F.col("count") / (smoothing * F.col("audience") / (total_audience or 1))
    )
    votes = pairs.join(targets, "item_id", "left_semi").join(counts, "user_id")
    votes = votes.select("item_id", "genre", "movies", evidence.alias("evidence"))
    fallback = targets.select(
        "item_id", *map(F.lit, (most_common.genre, most_common.movies, 0.0))
    )
    candidates = votes.union(fallback).groupBy("item_id", "genre", "movies")
    candidates = candidates.agg(F.sum("evidence").alias("evidence"))
    candidates = _with_confidence(
        candidates.withColumn("prior", F.col("movies") / total_movies)
    )

    predictions = candidates.select(
        "item_id", F.col("genre").alias("predicted_genre"), "confidence"
    )
    return targets.join(
        get_latest_per_key(predictions, ["item_id"], ["confidence"]), "item_id"
    )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of correct predictions among the movies that have a ``known_genre``."""
    is_correct = F.col("known_genre") == F.col("predicted_genre")
    return predictions.agg(F.avg(is_correct.cast("int"))).first()[0]


def _with_confidence(candidates: DataFrame) -> DataFrame:
    """Normalise ``prior * exp(evidence)`` per movie over all genres, including those with no row."""
    window = Window.partitionBy("item_id")
    with_max = candidates.withColumn("peak", F.max("evidence").over(window))
    mass = F.col("prior") * F.exp(F.col("evidence") - F.col("peak"))
    missing_mass = F.greatest(1 - F.sum("prior").over(window), F.lit(0.0)) * F.exp(
        -F.col("peak")
    )
    return with_max.withColumn(
        "confidence", mass / (F.sum(mass).over(window) + missing_mass)
    )
