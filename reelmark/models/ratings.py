"""Bias-adjusted movie scores and rating predictions, both from the factor model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.datasets.ratings import HIGHEST_RATING, LOWEST_RATING
from reelmark.models.factors import FactorSettings, fit_factors
from reelmark.operators.keys import skew_join
from reelmark.runtime.scratch import Scratch

BIAS_ONLY_SETTINGS = FactorSettings(rank=0, iterations=10, bias_penalty=10.0)
LATENT_FACTOR_SETTINGS = FactorSettings()


@dataclass(frozen=True)
class PredictionError:
    """RMSE of the model and of a baseline that predicts each movie's training mean."""

    model: float | None
    baseline: float | None


def compute_adjusted_scores(
    ratings: DataFrame, scratch: Scratch, settings: FactorSettings = BIAS_ONLY_SETTINGS
) -> DataFrame:
    """Score each movie as the global mean plus its bias, controlling for user bias."""
    model = fit_factors(ratings, _compute_global_mean(ratings), settings, scratch)
    score = (model.mean + F.col("weights")[0]).alias("adjusted_score")
    movies = model.movies.join(_compute_movie_means(ratings), "item_id")
    return movies.select("item_id", "rating_count", "mean_rating", score)


def predict(
    training: DataFrame,
    pairs: DataFrame,
    scratch: Scratch,
    settings: FactorSettings = LATENT_FACTOR_SETTINGS,
) -> DataFrame:
    """Fit on ``training``, then add ``predicted``, clipped to the rating scale, and ``is_cold``."""
    model = fit_factors(training, _compute_global_mean(training), settings, scratch)
    clipped = F.least(
        F.greatest("estimate", F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    return model.estimate(pairs).select(
        *pairs.columns, clipped.alias("predicted"), "is_cold"
    )


def compute_prediction_error(
    predictions: DataFrame, training: DataFrame
) -> PredictionError:
    """Compute the model and baseline RMSE against the actual ``rating``."""

    def rmse(predicted: Column) -> Column:
        return F.sqrt(F.avg((predicted - F.col("rating")) ** 2))

    baseline = F.coalesce("mean_rating", F.lit(_compute_global_mean(training)))
    joined = skew_join(predictions, _compute_movie_means(training), "item_id")
    return PredictionError(
        *joined.agg(rmse(F.col("predicted")), rmse(baseline)).first()
    )


def _compute_movie_means(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.avg("rating").alias("mean_rating"))


def _compute_global_mean(ratings: DataFrame) -> float:
    mean = ratings.agg(F.avg("rating")).first()[0]
    return (LOWEST_RATING + HIGHEST_RATING) / 2 if mean is None else mean
