"""Streaming jobs that track transaction status and match chargebacks to approvals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, max_by, struct

from cardfolio.functions.dates import (
    epoch_day,
    epoch_micros,
    truncate_to_hour,
    timedelta_to_micros,
    period_start,
)
from cardfolio.functions.feed import is_late, message_order
from cardfolio.model import APPROVED, CHARGEBACK, DECLINED
from cardfolio.operators.joins import lookup_join
from cardfolio.sources.batch_log import BatchLog
from cardfolio.sources.keyed_table import KeyedTable
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source
from cardfolio.streaming.deliveries import run_deduplicated_stream
from cardfolio.streaming.runner import AVAILABLE_NOW, TriggerConfig, read_feed

_CURRENT_STATE_COLUMNS = (
    "feed_seq",
    "account_id",
    "status",
    "trnx_amt",
    "trx_timestamp",
)
_PAIRS_SCHEMA = (
    "chargeback_seq bigint, approval_seq bigint, trnx_id string, account_id string, "
    "approved_amount decimal(10,2), chargeback_amount decimal(10,2), hours_between int"
)


def stream_current_status(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of each transaction's current status and amount.

    The message with the latest event time determines the current state, so an older message that
    arrives out of order only increments the ``messages`` count.
    """
    folder = f"{output_folder(spark, output)}/current_status"
    feed = read_feed(spark, source, pace).filter(col("trnx_id").isNotNull())
    messages = feed.selectExpr(
        "trnx_id",
        *_CURRENT_STATE_COLUMNS,
        "1L AS messages",
        "received_at AS first_received_at",
    )
    table = KeyedTable(spark, f"{folder}/transactions", messages.schema, key="trnx_id")

    def write_batch(batch: DataFrame, version: int) -> None:
        current_state = (
            batch.unionByName(table.find(batch, before=version))
            .groupBy("trnx_id")
            .agg(
                max_by(struct(*_CURRENT_STATE_COLUMNS), message_order()).alias(
                    "current"
                ),
                F.sum("messages").alias("messages"),
                F.min("first_received_at").alias("first_received_at"),
            )
        )
        table.upsert(current_state.select("*", "current.*"), version)

    run_deduplicated_stream(messages, folder, write_batch, pace)
    return table.read()


def stream_hourly_status_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of message, status and late-arrival counts per event-time hour and product."""
    folder = f"{output_folder(spark, output)}/hourly_status"
    statuses = {"approved": APPROVED, "declined": DECLINED, "chargebacks": CHARGEBACK}
    count_conditions = {
        "messages": lit(True),
        **{name: col("status") == status for name, status in statuses.items()},
        "late_messages": is_late(),
    }
    schema = ", ".join(
        [
            "hour_start timestamp_ntz, product_code bigint",
            *(f"{name} bigint" for name in count_conditions),
        ]
    )
    table = KeyedTable(
        spark,
        f"{folder}/hours",
        schema,
        key="hour_start",
        block="unix_date(date(hour_start))",
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        hourly_groups = batch.groupBy(
            truncate_to_hour("trx_timestamp").alias("hour_start"), "product_code"
        )
        deltas = materialize(
            hourly_groups.agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                )
            )
        )
        totals = deltas.unionByName(table.find(deltas, before=version)).groupBy(
            "hour_start", "product_code"
        )
        table.upsert(
            totals.agg(*(F.sum(name).alias(name) for name in count_conditions)), version
        )

    feed = read_feed(spark, source, pace).filter(col("trx_timestamp").isNotNull())
    messages = feed.select(
        "feed_seq", "product_code", "status", "trx_timestamp", "received_at"
    )
    run_deduplicated_stream(messages, folder, write_batch, pace)
    return table.read()


def match_chargebacks(
    chargebacks: DataFrame, approvals: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Join each chargeback to every approval of the same transaction that precedes it by at most ``max_gap``.

    Both inputs are filtered by status first. The join key includes a time bucket, so a hot ``trnx_id`` is
    only compared with messages close in time, and its approvals are salted in proportion to their count.
    """

    def prepare_join_side(messages: DataFrame, status: str, prefix: str) -> DataFrame:
        filtered = messages.filter(col("status") == status)
        filtered = filtered.select(
            "trnx_id", "account_id", "feed_seq", "trnx_amt", "instant"
        )
        return filtered.toDF(
            "trnx_id",
            f"{prefix}_account",
            f"{prefix}_seq",
            f"{prefix}_amount",
            f"{prefix}_at",
        )

    chargeback_period = period_start(col("chargeback_at"), max_gap)
    periods = explode(
        array(chargeback_period, chargeback_period - timedelta_to_micros(max_gap))
    )
    chargeback_side = materialize(
        prepare_join_side(chargebacks, CHARGEBACK, "chargeback").withColumn(
            "period", periods
        )
    )
    approval_side = prepare_join_side(approvals, APPROVED, "approval").withColumn(
        "period", period_start(col("approval_at"), max_gap)
    )
    gap_expr = "chargeback_at - approval_at"
    return (
        lookup_join(
            approval_side,
            chargeback_side,
            ["trnx_id", "period"],
            "inner",
            spread_by="approval_seq",
        )
        .filter(f"{gap_expr} BETWEEN 0 AND {timedelta_to_micros(max_gap)}")
        .selectExpr(
            "chargeback_seq",
            "approval_seq",
            "trnx_id",
            "approval_account AS account_id",
            "approval_amount AS approved_amount",
            "chargeback_amount",
            f"({gap_expr}) div {timedelta_to_micros(timedelta(hours=1))} AS hours_between",
        )
    )


def stream_chargeback_matching(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    within_days: int = 30,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match chargebacks to the approvals they reverse, regardless of arrival order, and return all pairs so far."""
    folder = f"{output_folder(spark, output)}/chargeback_matching"
    max_gap = timedelta(days=within_days)
    messages = (
        read_feed(spark, source, pace)
        .filter(col("status").isin(APPROVED, CHARGEBACK))
        .dropna(subset=["trnx_id", "trx_timestamp"])
        .withColumn("instant", epoch_micros("trx_timestamp"))
        .select("feed_seq", "trnx_id", "account_id", "trnx_amt", "status", "instant")
    )
    message_log = BatchLog(
        spark, f"{folder}/messages", messages.schema, block=epoch_day("instant")
    )
    pair_log = BatchLog(spark, f"{folder}/pairs", _PAIRS_SCHEMA, block="chargeback_seq")

    def write_batch(batch: DataFrame, version: int) -> None:
        new_messages = message_log.append(batch, version)
        days = message_log.blocks_of(new_messages).toDF("day").distinct()
        search_days = days.selectExpr(
            f"explode(sequence(day - {within_days}, day + {within_days}))"
        )
        transaction_ids = new_messages.select("trnx_id").distinct()
        history = materialize(
            message_log.rows(version, search_days).join(
                transaction_ids, "trnx_id", "left_semi"
            )
        )
        matches = match_chargebacks(
            new_messages, new_messages.unionByName(history), max_gap
        ).union(match_chargebacks(history, new_messages, max_gap))
        pair_log.append(matches, version)

    run_deduplicated_stream(messages, folder, write_batch, pace)
    return pair_log.rows()
