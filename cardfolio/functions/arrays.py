"""Constant arrays, and arithmetic on small vectors and matrices stored in array columns."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    from_json,
    lit,
    size,
    transform,
    zip_with,
)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array from a single literal. ``lit`` would add a JVM call and a plan node per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)),
        f"array<{element_type}>",
        {"mode": "FAILFAST"},
    )


def add_vectors(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def vector_times_matrix(vector: Column, matrix: Column) -> Column:
    """Multiply a row vector by a square matrix stored as an array of rows."""
    scaled_rows = zip_with(
        vector, matrix, lambda weight, row: transform(row, lambda value: weight * value)
    )
    return aggregate(scaled_rows, array_repeat(lit(0.0), size(vector)), add_vectors)
