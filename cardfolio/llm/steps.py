"""Materialize intermediate results as tables in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform

from cardfolio.operators.joins import estimated_bytes
from cardfolio.session import temporary_settings
from cardfolio.sources.scratch import scratch_folder, scratch_scope

_SPARK_CONF = {
    # Joins between materialized tables rely on AQE splitting skewed partitions into multiple tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the texts when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Tables up to this size are read as a single partition, so grouping or joining them needs no shuffle.
_SINGLE_TASK_MAX_BYTES = 2 << 20


def _write(df: DataFrame, output_dir: str) -> DataFrame:
    spark = df.sparkSession
    with temporary_settings(spark, _SPARK_CONF):
        df.write.parquet(f"{output_dir}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{output_dir}/rows")
    return (
        materialized_df.coalesce(1)
        if estimated_bytes(materialized_df) <= _SINGLE_TASK_MAX_BYTES
        else materialized_df
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with skew join optimization enabled and return the resulting scratch table."""
    return _write(df, scratch_folder(df.sparkSession))


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up its intermediate scratch tables."""

    @functools.wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = scratch_folder(df.sparkSession)
        with scratch_scope():
            return _write(step(df, *args, **kwargs), output_dir)

    return wrapper


def evaluate_once(column: Column) -> Column:
    """Prevent the optimizer from inlining ``column`` into downstream filters and lambdas, which would recompute it."""
    return explode(array(column))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if lambdas inside ``body`` reuse it."""
    return transform(array(value), lambda x: body(x))[0]
