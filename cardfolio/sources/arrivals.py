"""Incremental reads that feed each row appended to a table into a summary exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cardfolio.sources.versions import VersionedFolder


class HighWaterMarks:
    """Tracks the highest ``id`` processed by each summary version. Relies on loads appending increasing ids."""

    def __init__(self, spark: SparkSession, folder: str):
        self._marks = VersionedFolder(spark, folder)

    def _after(
        self, df: DataFrame, mark_path: str | None
    ) -> tuple[DataFrame, int | None]:
        last_id = (
            mark_path
            and self._marks.spark.read.schema("id bigint").parquet(mark_path).first()[0]
        )
        return (df if last_id is None else df.filter(col("id") > last_id)), last_id

    def latest_version(self) -> int:
        return max(self._marks.versions(), default=-1)

    def waiting(self, df: DataFrame) -> bool:
        """Return whether there are unprocessed rows above the latest high-water mark."""
        return not self._after(df, self._marks.current())[0].isEmpty()

    def take(self, df: DataFrame, version: int) -> DataFrame:
        """Return rows added since the previous version and save the new mark. Retries return the same rows."""
        new_df, last_id = self._after(df, self._marks.versions().get(version - 1))
        mark_df = new_df.agg(coalesce(F.max("id"), lit(last_id)).alias("id"))
        max_id = self._marks.store(mark_df, version).first()[0]
        return (
            new_df.limit(0) if max_id == last_id else new_df.filter(col("id") <= max_id)
        )
