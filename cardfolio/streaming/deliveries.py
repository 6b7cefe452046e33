"""Deduplication of redelivered messages.

Spark's streaming ``dropDuplicates`` shuffles all duplicates of a message to one task. Here each task
deduplicates locally first, and the remaining rows are anti-joined against a log of processed messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardfolio.operators.joins import anti_join
from cardfolio.sources.batch_log import BatchLog
from cardfolio.sources.scratch import materialize
from cardfolio.streaming.runner import TriggerConfig, run_stream


def drop_redelivered_messages(
    messages: DataFrame, processed_log: BatchLog, version: int
) -> DataFrame:
    """Drop messages found in earlier versions of the log. ``messages`` must be distinct and materialized."""
    return anti_join(
        messages,
        processed_log.rows(version, processed_log.blocks_of(messages)),
        "feed_seq",
    )


def run_deduplicated_stream(
    feed: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], object],
    pace: TriggerConfig,
) -> None:
    """Run a stream like ``run_stream``, but pass each message to ``write_batch`` only once."""
    processed_log = BatchLog(
        feed.sparkSession, f"{folder}/taken_in", "feed_seq bigint", block="feed_seq"
    )

    def write_new_messages(batch: DataFrame, version: int) -> None:
        new_messages = materialize(
            drop_redelivered_messages(batch, processed_log, version)
        )
        processed_log.append(new_messages, version)
        write_batch(new_messages, version)

    run_stream(
        feed, folder, write_new_messages, pace, prepare=lambda batch: batch.distinct()
    )
