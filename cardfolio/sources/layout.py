"""Physical table layouts that speed up the lookups a database would serve with indexes.

Partition pruning skips months or states. Within a partition, rows are sorted across files, so
Parquet min/max statistics can skip the files that do not contain the requested key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardfolio.model import (
    ACCOUNTS,
    CUSTOMERS,
    MERCHANTS,
    MONTH,
    PRODUCTS,
    TRANSACTIONS,
    Field,
    Table,
    text,
)
from cardfolio.sources.tables import Source, conform_to_schema, read_table, table_path
from cardfolio.sources.versions import publish_output


def _partition_value_expr(region_expr: str) -> str:
    """Return SQL that encodes a region as a path-safe partition value.

    Raw partition values would not distinguish null from an empty string.
    """
    slug = f"left(regexp_replace(lower({region_expr}), '[^a-z0-9]+', '-'), 32)"
    return f"coalesce(concat({slug}, '_', left(md5({region_expr}), 8)), 'none')"


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: derived partition columns with their SQL, and the sort order within partitions."""

    table: Table
    folders: Mapping[Field, str]
    order: Sequence[str]

    def with_folders(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {field.name: expr(sql) for field, sql in self.folders.items()}
        )

    def arranged(
        self, df: DataFrame, across_files: bool = True, rebalance: bool = True
    ) -> DataFrame:
        """Add the partition columns, then repartition and sort the rows for writing.

        With ``across_files``, rows are range-partitioned with the table's key as the last sort column. This spreads
        a skewed account or city over several evenly sized files, whereas hash bucketing would put it in one file
        and one task. Range partitioning reads the input twice, so appends only sort within files. If ``rebalance``
        is also false, there is no shuffle, and every task writes a file to each table partition it has rows for.
        """
        partition_cols = [field.name for field in self.folders]
        sort_cols = [*partition_cols, *self.order, self.table.key]
        df = self.with_folders(df)
        if across_files:
            df = df.repartitionByRange(*sort_cols)
        elif rebalance:
            df = df.hint("rebalance", *partition_cols)
        return df.sortWithinPartitions(*sort_cols)

    def path(self, location: str) -> str:
        """Return the storage path: the fact table itself, which loads and reports use, or a copy for dimensions."""
        return table_path(
            location if self.table == TRANSACTIONS else f"{location}/layout", self.table
        )

    def write(self, df: DataFrame, location: str) -> None:
        """Write ``df`` in this layout, replacing any existing data."""
        spark = df.sparkSession
        writer = self.arranged(conform_to_schema(df, self.table)).write.partitionBy(
            *(field.name for field in self.folders)
        )
        publish_output(
            spark,
            self.path(location),
            writer.parquet,
            lambda path: self._scan(spark, path),
        )

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table's columns, followed by its partition columns."""
        return self._scan(spark, self.path(location))

    def _scan(self, spark: SparkSession, path: str) -> DataFrame:
        schema = ", ".join(
            [
                self.table.schema,
                *(f"{field.name} {field.type}" for field in self.folders),
            ]
        )
        return spark.read.schema(schema).parquet(path)


TRANSACTION_LAYOUT = Layout(
    TRANSACTIONS,
    {Field(MONTH, "date"): "trunc(trnx_date, 'month')"},
    ["account_id", "trnx_date"],
)
CUSTOMER_LAYOUT = Layout(
    CUSTOMERS,
    {
        text("country_key"): _partition_value_expr("country"),
        text("state_key"): _partition_value_expr("state"),
    },
    ["city"],
)
ACCOUNT_LAYOUT = Layout(ACCOUNTS, {}, ["customer_id"])

LAYOUTS = (CUSTOMER_LAYOUT, ACCOUNT_LAYOUT, TRANSACTION_LAYOUT)


def source_with_layouts(spark: SparkSession, source: Source, location: str) -> Source:
    """Return a source for the analyses that reads the optimized tables at ``location`` instead of the originals."""
    lookup_tables = {
        table.name: read_table(spark, source, table) for table in (PRODUCTS, MERCHANTS)
    }
    return lookup_tables | {
        layout.table.name: layout.read(spark, location) for layout in LAYOUTS
    }


def filter_by_country_and_state(
    customers_df: DataFrame, country: str | None, state: str | None
) -> DataFrame:
    """Filter customers stored in ``CUSTOMER_LAYOUT`` by country and state, scanning only the matching partition."""
    return customers_df.sparkSession.sql(
        f"""
        SELECT * FROM {{customers}}
        WHERE country_key = {_partition_value_expr(":country")} AND country <=> :country
          AND state_key = {_partition_value_expr(":state")} AND state <=> :state
        """,
        args={"country": country, "state": state},
        customers=customers_df,
    )
