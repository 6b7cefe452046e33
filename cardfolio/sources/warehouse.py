"""A catalog schema of typed Parquet tables, with the fact table partitioned by month."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, md5, struct, to_json

from cardfolio.model import MONTH, TRANSACTIONS, Table, text
from cardfolio.operators.joins import anti_join
from cardfolio.sources.filesystem import count_paths, create_folder, qualify_path
from cardfolio.sources.layout import TRANSACTION_LAYOUT
from cardfolio.sources.scratch import output_folder
from cardfolio.sources.tables import Source, conform_to_schema, read_table, table_path
from cardfolio.sources.versions import complete_pending_replacements, replace_folders

# Spark's placeholder for null values in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def row_digest(*columns: str) -> Column:
    """Hash the columns into a row key that is stable across batches, whose sequence numbers may restart."""
    return md5(to_json(struct(*columns)))


def quarantine_of(incoming: Table) -> Table:
    """Define the quarantine table for an input's rejected rows, including their target table and rejection reason."""
    fields = (*incoming.fields, text("target"), text("reason"), text("row_digest"))
    return Table(f"quarantined_{incoming.name}", fields, key="row_digest")


class Warehouse:
    """A set of tables under one location, which any job can also use as its ``source``.

    Parquet tables are not transactional. Loads are idempotent because they insert only missing rows,
    write parent tables before child tables, and assume a single writer. ``location`` defaults to
    scratch space, and the default ``schema`` name is derived from the location.
    An existing unpartitioned fact table stays unpartitioned until ``layout_transactions`` is run on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self.location = qualify_path(spark, output_folder(spark, location))
        self.schema = (
            schema
            or f"cardfolio_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self._by_month: dict[Table, bool] = {}
        self._define(f"CREATE SCHEMA IF NOT EXISTS `{self.schema}`", self.location)
        catalog_location = qualify_path(
            spark, unquote(spark.catalog.getDatabase(self.schema).locationUri)
        )
        if catalog_location != self.location:
            raise ValueError(
                f"The schema {self.schema} already lies at {catalog_location}."
            )

    def _define(self, statement: str, location: str) -> None:
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"{statement} LOCATION '{escaped_location}'")

    def name_of(self, table: Table) -> str:
        """Return the schema-qualified table name for use in Spark SQL."""
        return f"`{self.schema}`.{table.name}"

    def create_tables(self, *tables: Table) -> None:
        """Create missing tables and re-register those written by an earlier session."""
        for table in tables:
            if table not in self._by_month:
                self._by_month[table] = self._create(table)

    def _create(self, table: Table) -> bool:
        """Create a table and return whether it is partitioned by month."""
        name = self.name_of(table)
        path = table_path(self.location, table)
        is_partitioned = False
        if is_fact := table.name == TRANSACTIONS.name:
            for parent in (self.location, path):
                complete_pending_replacements(self.spark, parent)
            is_partitioned = count_paths(self.spark, f"{path}/[^_.]*") == count_paths(
                self.spark, f"{path}/{MONTH}=*"
            )
        create_folder(self.spark, path)
        partition_clause = f"PARTITIONED BY ({MONTH} date)" if is_partitioned else ""
        self._define(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet {partition_clause}",
            path,
        )
        if is_fact and is_partitioned != (MONTH in self.spark.table(name).columns):
            raise ValueError(
                f"{name} is registered with another layout than its files have. Drop it from the catalog."
            )
        if is_partitioned:
            self.spark.catalog.recoverPartitions(name)
        return is_partitioned

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table. Later appends are not visible in the returned DataFrame."""
        self.create_tables(table)
        return read_table(self.spark, self.location, table).select(*table.columns)

    def append_rows(
        self,
        table: Table,
        df: DataFrame,
        sort_across_files: bool = False,
        gather: bool = True,
    ) -> None:
        """Append rows, matching columns by name and casting them to the table's types.

        The options control how fact rows are distributed across files; see ``Layout.arranged``.
        """
        self.create_tables(table)
        df = conform_to_schema(df, table)
        if self._by_month[table]:
            df = TRANSACTION_LAYOUT.arranged(df, sort_across_files, gather)
        df.write.insertInto(self.name_of(table))

    def replace_transactions(self, updates: DataFrame) -> None:
        """Upsert ``updates``, which must already be materialized, into the transactions table by id.

        Only the affected month partitions are rewritten. An unpartitioned table is rewritten in full.
        """
        if updates.isEmpty():
            return
        self.create_tables(TRANSACTIONS)
        existing, updates = read_table(
            self.spark, self.location, TRANSACTIONS
        ), conform_to_schema(updates, TRANSACTIONS)

        def apply_updates(df: DataFrame) -> DataFrame:
            return (
                conform_to_schema(df, TRANSACTIONS)
                .join(updates, "id", "left_anti")
                .unionByName(updates)
            )

        def write_partitions(folder: str) -> bool:
            affected = existing.join(updates, "id", "left_semi").unionByName(
                TRANSACTION_LAYOUT.with_folders(updates)
            )
            partition_value = coalesce(col(MONTH).cast("string"), lit(_NULL_PARTITION))
            months = [
                month
                for (month,) in affected.select(partition_value).distinct().collect()
            ]
            merged = TRANSACTION_LAYOUT.arranged(
                apply_updates(existing.filter(partition_value.isin(months)))
            )
            merged.write.partitionBy(MONTH).parquet(folder)
            for month in months:
                create_folder(self.spark, f"{folder}/{MONTH}={month}")
            return True

        def write_table(folder: str) -> bool:
            apply_updates(existing).write.parquet(table_path(folder, TRANSACTIONS))
            return True

        if self._by_month[TRANSACTIONS]:
            replace_folders(
                self.spark, table_path(self.location, TRANSACTIONS), write_partitions
            )
            self.spark.catalog.recoverPartitions(self.name_of(TRANSACTIONS))
        else:
            replace_folders(self.spark, self.location, write_table)
        self.spark.catalog.refreshTable(self.name_of(TRANSACTIONS))

    def unstored(
        self, table: Table, df: DataFrame, key: str | Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows not yet in the table. ``df`` must be unique by ``key``, which defaults to the table's key."""
        existing = self.read(table)
        return df if existing.isEmpty() else anti_join(df, existing, key or table.key)

    def insert_if_absent(
        self, table: Table, df: DataFrame, key: str | Sequence[str] | None = None
    ) -> None:
        """Append the rows whose key is not yet in the table, leaving existing rows unchanged."""
        self.append_rows(table, self.unstored(table, df, key))

    def quarantine(
        self,
        incoming: Table,
        rejected: DataFrame,
        target: Table,
        reason: str = "reason",
    ) -> None:
        """Write complete rejected rows to the quarantine table. Reloading a batch does not duplicate them."""
        labelled = rejected.withColumns(
            {"target": lit(target.name), "reason": col(reason)}
        )
        with_digest = labelled.withColumn(
            "row_digest", row_digest(*incoming.columns, "target")
        )
        self.insert_if_absent(quarantine_of(incoming), with_digest)


def create_working_copy(
    spark: SparkSession, source: Source, output: str | None, *tables: Table
) -> Warehouse:
    """Return the warehouse at ``output``, seeded from the source with the tables that a load will modify.

    If ``output`` is the source folder itself, nothing is copied and the load runs in place.
    """
    warehouse = Warehouse(spark, output)
    if not (
        isinstance(source, str) and qualify_path(spark, source) == warehouse.location
    ):
        for table in tables:
            warehouse.insert_if_absent(table, read_table(spark, source, table))
    return warehouse
