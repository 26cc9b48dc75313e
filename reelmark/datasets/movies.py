"""Dataset definition, cleaning and validation for movies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.datasets.spec import Dataset
from reelmark.functions.text import fill_unknown, strip, title_case
from reelmark.functions.times import DATE_FORMATS, parse_date
from reelmark.operators.cleaning import with_pushdown_barrier, strip_columns
from reelmark.operators.quality import TableConstraints

MOVIES = Dataset(
    name="movies",
    file_columns=(
        "item_id",
        "movie_title",
        "release_date",
        "IMDb_URL",
        "primary_genre",
    ),
    raw_schema=schemas.RAW_MOVIES,
    rules=TableConstraints(
        schemas.MOVIES, keys=("item_id",), not_null=("movie_title",)
    ),
    mark_column="release_date",
)

MOVIE_ATTRIBUTES = ("movie_title", "release_date", "imdb_url", "primary_genre")


def clean_movies(
    source: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Trim string attributes, title-case the genre and parse the release date. Keep all rows."""
    return strip_columns(MOVIES.parse(source), MOVIE_ATTRIBUTES).withColumns(
        {
            "primary_genre": title_case(F.col("primary_genre")),
            "release_date": parse_date(F.col("release_date"), date_formats),
        }
    )


def movie_faults(date_formats: Sequence[str] = DATE_FORMATS) -> dict[str, Column]:
    """Return rejection conditions for parsed source rows, keyed by reason in priority order."""
    return {
        "missing_id": F.isnull("item_id"),
        "missing_title": F.isnull("movie_title"),
        "missing_date": F.isnull("release_date"),
        "unreadable_date": parse_date(
            strip(F.col("release_date")), date_formats
        ).isNull(),
    }


def get_released_movies(
    source: DataFrame, cutoff: Column, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return cleaned rows with an ID, a title and a release date on or before ``cutoff``."""
    cleaned_df = with_pushdown_barrier(clean_movies(source, date_formats))
    complete_df = cleaned_df.dropna(subset=["item_id", "movie_title"])
    return complete_df.where(F.col("release_date") <= cutoff)


def with_genre(ratings_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Add ``genre`` to each rating, using ``Unknown`` if the movie or its genre is missing."""
    joined_df = ratings_df.join(
        movies_df.select("item_id", "primary_genre"), "item_id", "left"
    )
    return joined_df.withColumn("genre", fill_unknown(F.col("primary_genre"))).drop(
        "primary_genre"
    )
