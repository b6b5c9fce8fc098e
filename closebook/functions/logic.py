"""Helpers for building and combining boolean column expressions."""

import operator
from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true if no column is null. Allows Parquet predicate pushdown, unlike ``dropna``."""
    return all_of(F.col(name).isNotNull() for name in columns)


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first matching rule's label, or ``default``. Null conditions do not match."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def null_safe_isin(column: str, values: Collection) -> Column:
    """Like ``isin``, but ``None`` matches null and the result is never null."""
    value = F.col(column)
    is_in_values = value.isin([item for item in values if item is not None])
    return (
        value.isNull() | is_in_values
        if None in values
        else value.isNotNull() & is_in_values
    )
