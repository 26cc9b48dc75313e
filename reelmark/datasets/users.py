"""Dataset definition, cleaning and validation for user profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.datasets.spec import Dataset
from reelmark.functions.numbers import strip_zero_fraction
from reelmark.functions.text import empty_to_null, title_case
from reelmark.operators.cleaning import strip_columns
from reelmark.operators.quality import TableConstraints

USERS = Dataset(
    name="users",
    file_columns=("user_id", "age", "gender", "occupation", "zip_code"),
    raw_schema=schemas.RAW_USERS,
    rules=TableConstraints(schemas.USERS, keys=("user_id",), max_lengths={"gender": 1}),
    mark_column="user_id",
)

USER_ATTRIBUTES = ("gender", "age", "occupation", "zip_code")

# SCD Type 2 attributes: a change to any of them creates a new version of the user.
TRACKED_ATTRIBUTES = ("occupation", "zip_code")


def clean_users(source: DataFrame) -> DataFrame:
    """Trim attributes and normalize case. Age and zip code remain strings; all rows are kept."""
    return strip_columns(USERS.parse(source), USER_ATTRIBUTES).withColumns(
        {
            "age": strip_zero_fraction(F.col("age")),
            "gender": F.upper("gender"),
            "occupation": title_case(F.col("occupation")),
        }
    )


def user_faults() -> dict[str, Column]:
    """Return the rejection condition for parsed source rows, keyed by reason."""
    return {"missing_id": F.isnull("user_id")}


def get_users_with_id(source: DataFrame) -> DataFrame:
    """Return cleaned rows with a non-null user ID."""
    return clean_users(source).where(F.col("user_id").isNotNull())


def coerce_users(source: DataFrame) -> DataFrame:
    """Cast users with an ID to warehouse types, converting blanks and unparseable ages to null.

    Intended for archived data, where invalid values cannot be fixed upstream.
    """
    users_df = get_users_with_id(source)
    users_df = users_df.withColumns(
        {name: empty_to_null(F.col(name)) for name in USER_ATTRIBUTES}
    )
    return users_df.withColumns(USERS.rules.typed(users_df))
