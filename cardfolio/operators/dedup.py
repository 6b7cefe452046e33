"""Deduplicate to one full row per key. Map-side aggregation avoids sending all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from cardfolio.operators.joins import anti_join


def _one_per_key(
    df: DataFrame, key: str, agg_func: Callable[..., Column], order_by: Column | str
) -> DataFrame:
    non_key_cols = struct(*(name for name in df.columns if name != key))
    return (
        df.groupBy(key)
        .agg(agg_func(non_key_cols, order_by).alias("_row"))
        .select(key, "_row.*")
        .select(*df.columns)
    )


def first_per_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key. ``order_by`` must not be null."""
    return _one_per_key(df, key, min_by, order_by)


def last_per_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. ``order_by`` must not be null."""
    return _one_per_key(df, key, max_by, order_by)


def first_per_new_key(
    incoming: DataFrame, existing: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the first incoming row for each key that is not in ``existing`` (insert-if-absent semantics)."""
    return anti_join(first_per_key(incoming, key, order_by), existing, key)


def first_occurrences_of_new_values(
    incoming: DataFrame, existing: DataFrame, column: str, order_by: str
) -> DataFrame:
    """Return the minimum ``order_by`` value for each non-null value of ``column`` that is not in ``existing``."""
    first_occurrences = (
        incoming.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(order_by).alias(order_by))
    )
    return anti_join(first_occurrences, existing, column).select(order_by)
