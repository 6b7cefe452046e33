"""Read input tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StructType

from cardfolio.functions.arrays import constant_array
from cardfolio.model import MONTH, Table
from cardfolio.sources.filesystem import matching_paths

# A directory containing ``<table>.parquet`` for each table, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def get_latest_month_partition(
    spark: SparkSession, source: Source, table: Table
) -> str | None:
    """Return the first day of the latest month partition, or None if the table has no month partitions."""
    if isinstance(source, Mapping):
        return None
    partition_paths = matching_paths(
        spark, f"{table_path(source, table)}/{MONTH}=[0-9]*"
    )
    return partition_paths[-1].rpartition("=")[2] if partition_paths else None


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read the table's columns, followed by ``trnx_month`` if it is partitioned by month."""
    if isinstance(source, Mapping):
        return source[table.name]
    df = spark.read.schema(table.schema).parquet(table_path(source, table))
    # Spark cannot infer the partition column's type when every row has a null date.
    return df.withColumn(MONTH, col(MONTH).cast("date")) if MONTH in df.columns else df


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select only the table's columns, in schema order and cast to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        )
    )


def literal_rows(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    records = constant_array(
        (dict(zip(row_type.names, row)) for row in rows), row_type.simpleString()
    )
    return spark.range(1, numPartitions=1).select(inline(records))
