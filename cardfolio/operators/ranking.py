"""Consecutive global row numbering without a single-partition sort."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, spark_partition_id, when

from cardfolio.functions.arrays import constant_array
from cardfolio.session import get_shuffle_partitions
from cardfolio.sources.scratch import materialize

# Ranges with fewer rows than this are merged with the next one to avoid small tasks and files.
_MIN_ROWS = 2_000


def _compute_key_ranges(
    df: DataFrame, key: str, weight: Column
) -> tuple[list, list[int]]:
    """Return the lower bounds and total weights of similarly sized key ranges, at most one per partition."""
    partition_stats = (
        df.select(key, weight.alias("_weight"))
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), key)
        .groupBy(spark_partition_id())
        .agg(F.min(key), F.sum("_weight"))
    )
    lower_bounds, sizes = [], []
    for _, min_key, size in sorted(partition_stats.collect()):
        if sizes and sizes[-1] < _MIN_ROWS:
            sizes[-1] += size
        else:
            lower_bounds.append(min_key)
            sizes.append(size)
    return (lower_bounds, sizes) if lower_bounds else ([None], [0])


def _number_by_range(
    df: DataFrame,
    key: str,
    index_col: str,
    lower_bounds: Sequence,
    offsets: Iterable[int],
    weight: Column,
) -> DataFrame:
    """Partition rows by key range using binary search, then number each range from its offset."""
    bounds_array = constant_array(lower_bounds, dict(df.dtypes)[key])
    with_range = df.withColumn("_range", lit(0))
    for power in reversed(range(len(lower_bounds).bit_length())):
        candidate_range = col("_range") + 2**power
        meets_lower_bound = get(bounds_array, candidate_range) <= col(key)
        with_range = with_range.withColumn(
            "_range", when(meets_lower_bound, candidate_range).otherwise(col("_range"))
        )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_index = get(constant_array(offsets, "bigint"), "_range") + (
        F.sum(weight).over(running_window) - weight
    )
    return (
        with_range.repartitionById(len(lower_bounds), "_range")
        .withColumn(index_col, row_index)
        .drop("_range")
    )


def with_global_index(
    df: DataFrame,
    order_by: str,
    index_col: str,
    start: int = 1,
    weight: Column | int = 1,
) -> DataFrame:
    """Number rows consecutively from ``start``, ordered by a unique, non-null column.

    Each row reserves ``weight`` indices and is assigned the first. Ranges and their sizes are
    computed from the key column alone, so the full rows are shuffled only once. ``df`` is read
    more than once and should be a table scan or a materialized result.
    """
    bounds, sizes = _compute_key_ranges(df, order_by, lit(weight))
    return _number_by_range(
        df,
        order_by,
        index_col,
        bounds,
        accumulate(sizes[:-1], initial=start),
        lit(weight),
    )


def with_block_aligned_index(
    df: DataFrame, order_by: str, index_col: str, block_size: int
) -> DataFrame:
    """Number rows from 1 like ``with_global_index``, keeping each block of ``block_size`` rows in one partition.

    Each block can then be written as one file without a second shuffle of the full rows. The
    trade-off is that the keys are materialized and numbered first, to align the range
    boundaries with the blocks. ``df`` is read twice.
    """
    weight = lit(1)
    keys = materialize(df.select(order_by))
    bounds, sizes = _compute_key_ranges(keys, order_by, weight)
    range_size = block_size * max(math.ceil(sum(sizes) / len(sizes) / block_size), 1)
    if range_size < sum(sizes):
        indexed_keys = _number_by_range(
            keys, order_by, index_col, bounds, accumulate(sizes, initial=0), weight
        )
        boundary_keys = indexed_keys.filter(col(index_col) % range_size == 0).select(
            index_col, order_by
        )
        bounds = [key for _, key in sorted(boundary_keys.collect())]
    else:
        bounds = bounds[:1]
    return _number_by_range(
        df,
        order_by,
        index_col,
        bounds,
        (1 + range_size * i for i in range(len(bounds))),
        weight,
    )


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if the table is empty."""
    return df.agg(coalesce(F.max("id"), lit(0))).first()[0]


def assign_ids(new_df: DataFrame, order_by: str, existing_df: DataFrame) -> DataFrame:
    """Assign consecutive ``id`` values to new rows, starting after the maximum in ``existing_df``."""
    return with_global_index(new_df, order_by, "id", start=get_max_id(existing_df) + 1)
