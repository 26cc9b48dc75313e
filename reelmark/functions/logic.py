"""Helpers for combining conditions and referencing columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks in source names."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are no conditions."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.col(name).isNull() for name in columns)


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules as an array."""
    return F.array_compact(
        F.array(*(F.when(rule, label) for label, rule in rules.items()))
    )


def null_to_false(condition: Column) -> Column:
    """Replace a null boolean with false."""
    return F.coalesce(condition, F.lit(False))


def null_to_zero(name: str) -> Column:
    """Replace null with 0 and keep the column name, e.g. for counts after an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)
