"""Schemas for the source and data lake tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base`` plus one field per keyword argument."""
    return StructType([*(base or []), *(StructField(n, t) for n, t in types.items())])


RAW_MOVIES = columns(
    item_id=BIGINT,
    movie_title=TEXT,
    release_date=TEXT,
    imdb_url=TEXT,
    primary_genre=TEXT,
)
RAW_USERS = columns(
    user_id=BIGINT, age=TEXT, gender=TEXT, occupation=TEXT, zip_code=TEXT
)
RAW_RATINGS = columns(user_id=BIGINT, item_id=BIGINT, rating=DOUBLE, rated_epoch=BIGINT)

# Metadata column holding each CSV row's source file and position; it sorts in arrival order.
ORIGIN_COLUMN = "_origin"

RECEIVED_RATINGS = columns(RAW_RATINGS, received_at=TIME)
MOVIE_EXPORTS = columns(RAW_MOVIES, exported_at=TIME)
USER_EXPORTS = columns(RAW_USERS, exported_at=TIME)

SOURCE_FILES = columns(
    file_id=BIGINT,
    dataset_name=TEXT,
    file_path=TEXT,
    delivered_at=TIME,
    modified_at=TIME,
    header_text=TEXT,
)
SOURCE_LINES = columns(line_id=BIGINT, file_id=BIGINT, csv_text=TEXT)

MOVIES = columns(
    item_id=BIGINT,
    movie_title=TEXT,
    release_date=TIME,
    imdb_url=TEXT,
    primary_genre=TEXT,
)
USERS = columns(user_id=BIGINT, gender=TEXT, age=INT, occupation=TEXT, zip_code=TEXT)
RATINGS = columns(user_id=BIGINT, item_id=BIGINT, rating=DOUBLE, rated_at=TIME)

USER_VERSIONS = columns(USERS, valid_from=TIME, valid_to=TIME, is_current=BOOLEAN)

# last_updated is the latest export that changed the movie; last_seen is the latest containing it.
GOLD_MOVIES = columns(MOVIES, last_updated=TIME, last_seen=TIME)

# Lineage columns, populated when known, stop a stale duplicate from overwriting a correction.
GOLD_RATINGS = columns(RATINGS, received_at=TIME, file_id=BIGINT, line_id=BIGINT)

LOAD_LOG = columns(
    layer=TEXT,
    dataset_name=TEXT,
    max_value=TEXT,
    records_loaded=BIGINT,
    processing_time=TIME,
)
LEDGER = columns(LOAD_LOG, period_end=TIME, load_id=TEXT)
