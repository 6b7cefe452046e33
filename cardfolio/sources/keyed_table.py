"""Upserts on plain Parquet, with cost proportional to the number of changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructField, StructType

from cardfolio.operators.joins import as_list
from cardfolio.sources.batch_log import BatchLog
from cardfolio.sources.versions import VersionedFolder


class KeyedTable(BatchLog):
    """A merge-on-read table in which each version replaces only the rows for the keys it contains.

    A key may have one row or a few. ``block`` must be derived from the key and defaults to its hash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: str | Sequence[str],
        block: str | None = None,
        merge_every: int = 10,
    ):
        self.key = as_list(key)
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        tagged_fields = [
            StructField(f.name, f.dataType, metadata={"is_key": f.name in self.key})
            for f in fields
        ]
        block = block or f"xxhash64({', '.join(self.key)})"
        super().__init__(
            spark,
            folder,
            StructType(tagged_fields).add("_removed", "boolean"),
            block,
            merge_every,
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> KeyedTable:
        """Open an existing table using the schema and key stored in its files. A job may still be writing to it."""
        latest_path = VersionedFolder(spark, f"{folder}/changes").current()
        if latest_path is None:
            raise FileNotFoundError(f"There is no table at {folder}")
        stored_schema = spark.read.parquet(latest_path).schema
        fields = [field for field in stored_schema if not field.name.startswith("_")]
        key = [field.name for field in fields if field.metadata["is_key"]]
        return cls(
            spark, folder, StructType(fields), key, **stored_schema["_block"].metadata
        )

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Insert or replace the rows for each key in ``df`` and return the newly stored rows.

        A row whose ``removed`` column is true is a tombstone that deletes its key.
        """
        is_removed = col("removed") if "removed" in df.columns else lit(False)
        return (
            self.append(df.withColumn("_removed", is_removed), version)
            .filter("NOT _removed")
            .drop("_removed")
        )

    def read(
        self, before: int | None = None, blocks_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was prior to version ``before``.

        Given a single-column ``blocks_df``, the scan skips most other blocks.
        """
        return self.rows(before, blocks_df).filter("NOT _removed").drop("_removed")

    def find(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up rows for the non-null keys in ``keys_df``, which is read twice and should be materialized."""
        candidates_df = self.read(before, self.blocks_of(keys_df))
        return candidates_df.join(
            keys_df.select(*self.key), self.key, "left_semi"
        ).select(*candidates_df.columns)

    def _combined(
        self, paths: list[str], blocks_df: DataFrame | None = None
    ) -> DataFrame:
        df = super()._combined(paths, blocks_df)
        if len(paths) < 2:
            return df
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
