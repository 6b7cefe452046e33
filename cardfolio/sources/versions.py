"""Atomic publishing of versioned outputs.

Every write goes to a new subdirectory and is committed by creating a marker file in it. An interrupted
write therefore never corrupts what readers see, and data from earlier runs is never overwritten or
deleted. Only one job may write to a directory at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64
from pyspark.sql.types import StructType

from cardfolio.sources.filesystem import (
    create_marker,
    create_unique_folder,
    exists,
    matching_paths,
    move,
)

_MARKER = "_PUBLISHED"
_REPLACEMENTS = "_replacements"


class VersionedFolder:
    """A directory of numbered versions, read as either full snapshots (``current``) or appends (``read_all``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # The single writer caches the listing and tracks its own commits. Readers list the directory every time.
        self._known: dict[int, str] | None = None

    def versions(self) -> dict[int, str]:
        """Return the paths of the published versions, keyed by version number, oldest first."""
        if self._known is not None:
            return self._known
        markers = matching_paths(self.spark, f"{self.root}/v*-*/{_MARKER}")
        paths = [marker.removesuffix(f"/{_MARKER}") for marker in markers]
        return {int(path.rpartition("/v")[2].partition("-")[0]): path for path in paths}

    def current(self) -> str | None:
        """Return the path of the latest published version, if there is one."""
        return next(reversed(self.versions().values()), None)

    def start_writing(self) -> dict[int, str]:
        self._known = self.versions()
        return self._known

    def publish(self, write: Callable[[str], None], number: int | None = None) -> str:
        """Write and commit version ``number`` (by default the next one) unless it exists; return its path."""
        versions = self.start_writing()
        if number is None:
            number = max(versions, default=0) + 1
        if number not in versions:
            # The random suffix keeps a retry from colliding with files left by an interrupted attempt.
            path = f"{self.root}/v{number:08d}-{uuid.uuid4().hex[:8]}"
            write(path)
            create_marker(self.spark, f"{path}/{_MARKER}")
            versions[number] = path
        return versions[number]

    def store(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Publish ``rows`` as Parquet and return the stored version."""
        return self.spark.read.schema(rows.schema).parquet(
            self.publish(rows.write.parquet, number)
        )

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet data of all published versions as one DataFrame."""
        return self.spark.read.schema(schema).parquet(*self.versions().values())


def checksum(rows: DataFrame) -> tuple:
    """Return the row count and an order-independent sum of row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return tuple(rows.agg(count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first())


def complete_pending_replacements(spark: SparkSession, parent: str) -> None:
    """Move all committed replacements into place, including any left pending by an interrupted run."""
    for staged_path in matching_paths(spark, f"{parent}/{_REPLACEMENTS}/*/new/[^_.]*"):
        attempt_dir, _, name = staged_path.rsplit("/", 2)
        if exists(spark, f"{attempt_dir}/{_MARKER}"):
            if exists(spark, f"{parent}/{name}"):
                move(spark, f"{parent}/{name}", f"{attempt_dir}/previous/{name}")
            move(spark, staged_path, f"{parent}/{name}")


def replace_folders(
    spark: SparkSession, parent: str, write: Callable[[str], bool]
) -> None:
    """Stage directories with ``write``, then swap each in for the directory of the same name in ``parent``.

    Replaced directories are retained in ``<parent>/_replacements``, which Spark and Hadoop readers skip.
    If ``write`` fails or returns false, the staged output is discarded and ``parent`` is left unchanged.
    """
    complete_pending_replacements(spark, parent)
    attempt_dir, remove_attempt_dir = create_unique_folder(
        spark, f"{parent}/{_REPLACEMENTS}"
    )
    try:
        if write(f"{attempt_dir}/new"):
            create_marker(spark, f"{attempt_dir}/{_MARKER}")
    finally:
        if not exists(spark, f"{attempt_dir}/{_MARKER}"):
            remove_attempt_dir()
    complete_pending_replacements(spark, parent)
    if not exists(spark, f"{attempt_dir}/previous"):
        remove_attempt_dir()


def publish_output(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    read: Callable[[str], DataFrame],
) -> str:
    """Replace the contents of ``path`` with the output of ``write``, for readers that are not version-aware.

    If ``read`` returns the same rows for both outputs, the existing files are kept and the new copy is discarded.
    """
    parent, _, name = path.rpartition("/")

    def write_if_changed(staging_dir: str) -> bool:
        write(f"{staging_dir}/{name}")
        return not exists(spark, path) or checksum(
            read(f"{staging_dir}/{name}")
        ) != checksum(read(path))

    replace_folders(spark, parent, write_if_changed)
    return path
