"""An append-only Parquet table of batches that uses data skipping to find related rows without a full scan."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from cardfolio.sources.versions import VersionedFolder

# Parquet skips whole pages using min/max statistics, so a page is the smallest unit a lookup reads.
_PAGE_ROWS = 2_000

# Filter on up to this many blocks; a batch that touches more falls back to a full table scan.
_MAX_BLOCKS = 10_000
_MAX_RANGES = 64


def _build_block_filter(blocks_df: DataFrame) -> Column:
    """Build a ``_block`` predicate that covers all given values in a few ranges, excluding the widest gaps."""
    values = sorted(
        value for (value,) in blocks_df.dropna().distinct().take(_MAX_BLOCKS + 1)
    )
    if not 0 < len(values) <= _MAX_BLOCKS:
        return lit(bool(values))
    gaps = [(low, high) for low, high in pairwise(values) if high > low + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [values[0], *(bound for gap in widest_gaps for bound in gap), values[-1]]
    )
    return expr(
        " OR ".join(
            f"_block >= {low}L AND _block <= {high}L"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
    )


class BatchLog:
    """An append-only log of consecutive versions. Writes are idempotent, making this an exactly-once sink.

    Files are sorted by ``block``, an integer SQL expression such as a day number or key hash. Compaction is tiered:
    every ``merge_every`` versions are merged into a snapshot, every ``merge_every`` snapshots into a larger one,
    and so on. Rewrites per row and tables opened per read are therefore logarithmic in the number of versions.
    Version 0 is meant for the initial load and is never rewritten. ``folders`` maps partition column names to
    SQL expressions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        block: str,
        merge_every: int = 10,
        folders: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.block = block
        self._merge_every = merge_every
        self._folders = dict(folders or {})
        self._changes = VersionedFolder(spark, f"{folder}/changes")
        self._snapshots = VersionedFolder(spark, f"{folder}/snapshots")

    def latest_version(self) -> int:
        """Return the highest version written, or -1 for a new table."""
        return next(reversed(self._changes.versions()), -1)

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append ``df`` as the given version and return the stored rows."""
        typed_cols = (
            col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in self.schema
        )
        layout_metadata = {"block": self.block, "merge_every": self._merge_every}
        block_col = (
            expr(self.block).cast("long").alias("_block", metadata=layout_metadata)
        )
        batch_df = df.select(*typed_cols).select(
            "*", block_col, lit(version).cast("long").alias("_version")
        )
        path = self._changes.publish(
            lambda path: self._write(batch_df, path, across_files=version == 0), version
        )

        self._snapshots.start_writing()
        if (span := self._span(version)) > 1:
            compacted_df = self._combined(
                self._paths(version + 1, after=version - span)
            )
            self._snapshots.publish(
                lambda path: self._write(compacted_df, path, across_files=True), version
            )
        return self._scan([path]).select(*self.schema.names)

    def rows(
        self, before: int | None = None, blocks_df: DataFrame | None = None
    ) -> DataFrame:
        """Read all versions, or only those earlier than ``before``.

        Given a single-column ``blocks_df``, the scan skips most other blocks.
        """
        return self._combined(self._paths(before), blocks_df).select(*self.schema.names)

    def blocks_of(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(self.block)

    def _combined(
        self, paths: list[str], blocks_df: DataFrame | None = None
    ) -> DataFrame:
        stored_df = self._scan(paths)
        return (
            stored_df.filter(_build_block_filter(blocks_df))
            if paths and blocks_df is not None
            else stored_df
        )

    def _span(self, version: int) -> int:
        """Return how many versions, ending with this one, are compacted once it is written."""
        span = 1
        while version and version % (span * self._merge_every) == 0:
            span *= self._merge_every
        return span

    def _paths(self, before: int | None, after: int = -1) -> list[str]:
        """Return the fewest paths that cover the versions between ``after`` and ``before``, both exclusive."""
        changes = self._changes.versions()
        snapshots = self._snapshots.versions()
        version = next(reversed(changes), -1) if before is None else before - 1
        paths = []
        while version > after:
            if path := snapshots.get(version) or changes.get(version):
                paths.append(path)
            version -= self._span(version) if version in snapshots else 1
        return paths

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add("_block", "long").add("_version", "long")
        )
        stored_df = self.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return stored_df if paths else stored_df.limit(0)

    def _write(self, df: DataFrame, path: str, across_files: bool) -> None:
        sort_cols = [*self._folders, "_block"]
        df = df.withColumns({name: expr(sql) for name, sql in self._folders.items()})
        sorted_df = (
            df.sort(*sort_cols)
            if across_files
            else df.hint("rebalance").sortWithinPartitions(*sort_cols)
        )
        sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            path, partitionBy=[*self._folders]
        )
