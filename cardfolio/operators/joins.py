"""Joins for large DataFrames whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cardfolio.session import get_shuffle_partitions
from cardfolio.sources.tables import literal_rows

# Fraction of rows sampled to detect hot keys. It only affects the query plan, never the result.
_PROBE_FRACTION = 0.01

# Each salt bucket holds about an eighth of a partition, so buckets that hash to the same partition add little skew.
_SALTS_PER_PARTITION = 8


def as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark derives from the input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``.

    That size ignores the rows an ``explode`` adds, so a plan with one never counts as small.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        estimated_bytes(df) <= threshold
        and "Generate " not in df._jdf.queryExecution().optimizedPlan().treeString()
    )


def find_hot_keys(df: DataFrame, key_hash: Column) -> list[Row]:
    """Return the keys that would fill over half a shuffle partition, each with the number of salts it needs.

    The result is bounded: fewer than two hot keys per partition, and fewer than ten salts per partition in total.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = (
        df.select(key_hash.alias("key"))
        .sample(fraction=_PROBE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    partition_load = (
        col("count") * num_partitions / key_counts.agg(F.sum("count")).scalar()
    )
    return (
        key_counts.filter(partition_load > 0.5)
        .select("key", ceil(partition_load * _SALTS_PER_PARTITION))
        .collect()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | Sequence[str],
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` that has few rows per join key.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise rows with a hot key, including
    null, are salted by their ``spread_by`` columns, with a salt count proportional to the key's frequency, and
    only those keys' lookup rows are replicated. Detecting hot keys takes an extra pass over the key columns
    of ``df``, so ``df`` should be a table scan or a materialized result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    join_keys = as_list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)

    key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )
    hot_keys = find_hot_keys(df, key_hash)
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)

    salt_counts = broadcast(
        literal_rows(df.sparkSession, "_key bigint, _salts bigint", hot_keys)
    )

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = input_df.withColumn("_key", key_hash).join(
            salt_counts, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted = with_salt(df, pmod(xxhash64(*as_list(spread_by)), num_salts))
    replicated = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def anti_join(df: DataFrame, existing: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key is not in ``existing``. Expects at most one row per key in ``df``.

    A small batch's keys are broadcast to filter a large existing table, which avoids shuffling that table.
    """
    join_keys = as_list(on)
    existing_keys = existing.select(*join_keys)
    if fits_broadcast(existing_keys):
        existing_keys = broadcast(existing_keys)
    elif fits_broadcast(incoming_keys := df.select(*join_keys)):
        existing_keys = existing_keys.join(
            broadcast(incoming_keys), join_keys, "left_semi"
        ).distinct()
    else:
        existing_keys = existing_keys.distinct()
    return df.join(existing_keys, join_keys, "left_anti").select(*df.columns)


def expand_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 1 in ``index_col``. Drop rows whose count is null or below 1."""
    return df.withColumn(index_col, explode(when(count >= 1, sequence(lit(1), count))))
