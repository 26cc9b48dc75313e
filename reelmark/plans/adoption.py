"""Bootstrap a lake from the tables of an existing warehouse."""

from functools import partial

from pyspark.sql import DataFrame

from reelmark.runtime.session import run_concurrently
from reelmark.sources.lake import Lake


def import_warehouse(
    lake: Lake,
    *,
    movies: DataFrame | None = None,
    users: DataFrame | None = None,
    ratings: DataFrame | None = None,
    silver_ratings: DataFrame | None = None,
    ledger: DataFrame | None = None,
) -> None:
    """Copy the given gold tables, silver ratings and load log into an empty lake, unchanged."""
    writes = [
        (lake.gold_movies.replace, movies),
        (lake.gold_users.replace, users),
        (lake.gold_ratings.replace_months, ratings),
        (lake.silver_ratings.replace_months, silver_ratings),
        (lake.ledger.adopt, ledger),
    ]
    run_concurrently(
        lake.spark, *(partial(write, df) for write, df in writes if df is not None)
    )
