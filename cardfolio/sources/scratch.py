"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardfolio.session import is_local
from cardfolio.sources.filesystem import create_unique_folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardfolio-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch directories created inside the block when it exits, rather than at application exit."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary directory that all executors can access."""
    folder, remove_folder = create_unique_folder(
        spark, _shared_folder(spark), temporary=True
    )
    if exit_stack := _scope.get():
        exit_stack.callback(remove_folder)
    return folder


def output_folder(spark: SparkSession, output_path: str | None) -> str:
    """Return ``output_path`` if given, or a scratch directory for a trial run."""
    return output_path or scratch_folder(spark)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch Parquet table, and return that table.

    Unlike a cache, it survives executor loss, and the optimizer knows its actual size
    and can prune its columns. ``compression`` is a Parquet codec and defaults to the session's.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
