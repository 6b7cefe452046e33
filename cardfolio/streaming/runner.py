"""Helpers for reading the feed as a stream and writing micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cardfolio.model import FEED
from cardfolio.session import get_shuffle_partitions, temporary_settings
from cardfolio.sources.scratch import materialize, scratch_scope
from cardfolio.sources.tables import Source

_BATCH_BYTES_PER_CORE = 256 * 2**20

# State never expires, so default to on-disk RocksDB with changelog checkpointing. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, rate limit and state partitioning settings for a streaming query.

    Attributes:
        every: Processing-time trigger interval, such as ``"1 minute"``, for a long-running query.
            By default the job processes all available data and stops.
        files_per_batch: Maximum number of files per micro-batch. By default batches are limited by size in bytes.
        state_partitions: Number of state store partitions, fixed by the first run. Defaults to the cluster's core count.
    """

    every: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = TriggerConfig()


def build_rate_limited_reader(
    spark: SparkSession, pace: TriggerConfig
) -> DataStreamReader:
    if pace.files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", pace.files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_feed(spark: SparkSession, source: Source, pace: TriggerConfig) -> DataFrame:
    """Read the feed as a stream with its declared schema. A mapping source may supply any streaming DataFrame."""
    if isinstance(source, Mapping):
        return source[FEED.name]
    # A glob pattern lets the path be either a single file or a folder that keeps receiving files.
    return (
        build_rate_limited_reader(spark, pace)
        .schema(FEED.schema)
        .parquet(f"{source}/{{{FEED.name}.parquet}}")
    )


def run_stream(
    df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], object],
    pace: TriggerConfig,
    mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> None:
    """Call ``write_batch(batch, version)`` for each micro-batch, with versions starting at 1.

    The batch is passed through ``prepare`` and materialized first, so ``write_batch`` can read it
    repeatedly. After a restart, Spark replays the unfinished batch with the same version.
    Versioned tables skip versions that are already committed, so each batch takes effect exactly once.
    """
    spark = df.sparkSession
    # The query uses the state partition count and disables AQE; ``write_batch`` must not inherit those settings.
    batch_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), temporary_settings(batch.sparkSession, batch_conf):
            write_batch(materialize(prepare(batch)), batch_id + 1)

    state_conf = {
        name: spark.conf.get(name, default) for name, default in _STATE_DEFAULTS.items()
    }
    state_conf["spark.sql.shuffle.partitions"] = str(
        pace.state_partitions or spark.sparkContext.defaultParallelism
    )
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(process_batch)
    )
    with temporary_settings(spark, state_conf):
        query = (
            writer.trigger(processingTime=pace.every)
            if pace.every
            else writer.trigger(availableNow=True)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
