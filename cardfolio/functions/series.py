"""Column expressions that assign values by row number."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when


def round_robin(row_number: Column, values: Sequence) -> Column:
    """Assign values round-robin: each row gets ``values[row_number % len(values)]``."""
    return get(lit(list(values)), (row_number % len(values)).cast("int"))


def weighted_round_robin(row_number: Column, weights: Mapping[object, int]) -> Column:
    """Assign values round-robin, repeating each for as many consecutive rows as its weight."""
    return round_robin(
        row_number, [value for value, weight in weights.items() for _ in range(weight)]
    )


def amount_every_nth_row(row_number: Column, period: int, amount: Column) -> Column:
    """Return ``amount`` on every ``period``-th row and 0 otherwise."""
    return when(row_number % period == 0, amount).otherwise(0)
