"""Subtotals over pre-aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, every, grouping_id, lit


def rollup_levels(
    df: DataFrame, keys: Sequence[str], level_col: str, *measures: Column
) -> DataFrame:
    """Aggregate by every prefix of ``keys``, recording the number of grouping keys in ``level_col``.

    The level distinguishes a rolled-up key from a null in the data. Unlike a plain ``rollup``,
    this returns a grand total row even for empty input. It does so by adding a placeholder row
    of nulls, so measures must ignore nulls.
    """
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("_blank")
    )
    level = (len(keys) - bit_count(grouping_id())).cast("int")
    return (
        df.withColumn("_blank", lit(False))
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*keys)
        .agg(level.alias(level_col), every("_blank").alias("_blank"), *measures)
        .filter((col(level_col) == 0) | ~col("_blank"))
        .selectExpr(level_col, f"* EXCEPT ({level_col}, _blank)")
    )
