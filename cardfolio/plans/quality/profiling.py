"""Row counts and column profiles for post-load checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)

from cardfolio.functions.dates import epoch_micros
from cardfolio.functions.money import zero_if_null
from cardfolio.model import TRANSACTIONS, WAREHOUSE_TABLES, Field, Table
from cardfolio.operators.joins import union_all
from cardfolio.sources.tables import Source, read_table


def count_table_rows(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return union_all(
        df.agg(lit(table.name).alias("table_name"), count("*").alias("row_count"))
        for table, df in tables.items()
    )


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each of the four warehouse tables as a quick post-load check."""
    return count_table_rows(
        {table: read_table(spark, source, table) for table in WAREHOUSE_TABLES}
    )


def _encode_profile_value(field: Field) -> Column:
    """Encode a value as a struct holding a string or a bigint, so that all columns can share one aggregation."""
    value = col(field.name)
    text, number = lit(None), lit(None)
    if field.type == "string":
        text = value
    elif field.type == "date":
        number = unix_date(value)
    elif field.type == "timestamp_ntz":
        number = epoch_micros(field.name)
    else:
        number = value * 100 if field.type.startswith("decimal") else value
    return struct(
        text.cast("string").alias("text"), number.cast("bigint").alias("number")
    )


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute one row of exact statistics per column in a single table scan."""
    is_not_null = col("text").isNotNull() | col("number").isNotNull()
    zero_counts = df.sparkSession.range(len(table.fields), numPartitions=1).selectExpr(
        "id AS pos", "0L AS count"
    )
    return (
        df.select(posexplode(array(*map(_encode_profile_value, table.fields))))
        .groupBy("pos", "col.text", "col.number")
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("pos")
        .agg(
            get(lit(table.columns), col("pos").cast("int")).alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(~is_not_null, col("count"))).alias("nulls"),
            count_if(is_not_null).alias("distinct_values"),
            zero_if_null(F.max(when(is_not_null, col("count")))).alias(
                "top_value_rows"
            ),
            F.max(length("text")).alias("max_length"),
        )
        .drop("pos")
    )


def profile_transaction_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count, distinct count, top value frequency and max string length per transaction column."""
    return profile_columns(read_table(spark, source, TRANSACTIONS), TRANSACTIONS)
