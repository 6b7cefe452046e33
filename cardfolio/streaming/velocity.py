"""Velocity alerts for runs (sessions) of closely spaced transactions on one card.

Spark's session windows require a watermark and do not support distinct counts, and here an arbitrarily
late message can merge two runs. Runs are therefore stored as time spans. Each batch merges its own
spans with the neighbouring stored spans and recounts only the runs that changed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    some,
    to_date,
)

from cardfolio.functions.dates import (
    epoch_day,
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
    period_start,
)
from cardfolio.model import APPROVED, DECLINED
from cardfolio.operators.joins import lookup_join
from cardfolio.sources.batch_log import BatchLog
from cardfolio.sources.keyed_table import KeyedTable
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source
from cardfolio.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed,
    run_stream,
)

_CARD_COLUMN = "credit_card_number"
_CARD_EVENTS_SCHEMA = (
    f"{_CARD_COLUMN} string, trnx_id string, instant bigint, declined boolean"
)
_SPANS_SCHEMA = f"{_CARD_COLUMN} string, start bigint, end bigint, day bigint"
_ALERTS_SCHEMA = f"{_CARD_COLUMN} string, run_start timestamp_ntz, run_end timestamp_ntz, transactions bigint, declined bigint"
_HOUR = timedelta(hours=1)


def _explode_days(start: str, end: str) -> Column:
    """Generate one row per epoch day between two timestamps in epoch microseconds, inclusive."""
    return expr(f"explode(sequence({epoch_day(start)}, {epoch_day(end)}))")


def _build_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events into one span per card and time bucket of length ``gap``.

    Events in one bucket always belong to the same run. This bounds the size of each window partition
    by the number of buckets, even for the busiest card.
    """
    buckets = events.groupBy(_CARD_COLUMN, period_start(col("instant"), gap))
    return buckets.agg(
        F.min("instant").alias("start"), F.max("instant").alias("end")
    ).select(_CARD_COLUMN, "start", "end")


def _find_changed_runs(
    new_spans: DataFrame, existing_spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge spans less than ``gap`` apart and return the runs that contain a new span."""
    card_window = Window.partitionBy(_CARD_COLUMN).orderBy("start", "end")
    max_prior_end = F.max("end").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        new_spans.withColumn("is_new", lit(True))
        .unionByName(existing_spans.withColumn("is_new", lit(False)))
        .withColumn(
            "is_break", col("start") - max_prior_end >= timedelta_to_micros(gap)
        )
        .withColumn("run", count_if("is_break").over(card_window))
        .groupBy(_CARD_COLUMN, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            some("is_new").alias("is_new"),
        )
        .filter("is_new")
        .select(_CARD_COLUMN, "start", "end")
    )


def _count_transactions(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Count each run's distinct and declined transactions, joining events to runs on card and hour."""
    hours = sequence(
        period_start(col("start"), _HOUR), "end", lit(timedelta_to_micros(_HOUR))
    )
    joined = lookup_join(
        events.withColumn("hour", period_start(col("instant"), _HOUR)),
        runs.withColumn("hour", explode(hours)),
        [_CARD_COLUMN, "hour"],
        "inner",
        spread_by=["trnx_id", "instant"],
    )
    return (
        joined.filter("instant BETWEEN start AND end")
        .groupBy(_CARD_COLUMN, "start", "end", "trnx_id")
        .agg(some("declined").alias("declined"))
        .groupBy(
            _CARD_COLUMN,
            from_epoch_micros("start").alias("run_start"),
            from_epoch_micros("end").alias("run_end"),
        )
        .agg(count("*").alias("transactions"), count_if("declined").alias("declined"))
    )


def _find_superseded_alerts(
    existing_alerts: DataFrame, new_alerts: DataFrame
) -> DataFrame:
    """Return the existing alerts whose run was merged into a run that starts earlier."""
    days = explode(sequence(to_date("run_start"), to_date("run_end")))
    spans_by_day = new_alerts.select(_CARD_COLUMN, days, "run_start", "run_end").toDF(
        _CARD_COLUMN, "day", "since", "until"
    )
    candidates = existing_alerts.withColumn("day", to_date("run_start")).join(
        spans_by_day, [_CARD_COLUMN, "day"]
    )
    return candidates.filter("run_start > since AND run_start <= until").select(
        *existing_alerts.columns
    )


def stream_card_velocity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    gap_minutes: int = 5,
    min_transactions: int = 4,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of runs with at least ``min_transactions`` transactions on one card.

    A run continues while consecutive approvals or declines are less than ``gap_minutes`` apart.
    """
    gap = timedelta(minutes=gap_minutes)
    folder = f"{output_folder(spark, output)}/card_velocity"
    event_log = BatchLog(
        spark, f"{folder}/uses", _CARD_EVENTS_SCHEMA, block=epoch_day("instant")
    )
    # A run has one row per day it covers. When a run grows, its old rows can stay because the new span contains them.
    run_log = BatchLog(spark, f"{folder}/runs", _SPANS_SCHEMA, block="day")
    alerts = KeyedTable(
        spark,
        f"{folder}/alerts",
        _ALERTS_SCHEMA,
        [_CARD_COLUMN, "run_start"],
        block="unix_date(date(run_start))",
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        events = event_log.append(batch, version)
        nearby_runs = run_log.rows(
            version,
            events.select(
                _explode_days(
                    f"instant - {timedelta_to_micros(gap)}",
                    f"instant + {timedelta_to_micros(gap)}",
                )
            ),
        )
        existing_spans = nearby_runs.drop("day").join(
            events.select(_CARD_COLUMN).distinct(), _CARD_COLUMN, "left_semi"
        )
        changed_runs = _find_changed_runs(
            _build_spans(events, gap), existing_spans, gap
        ).withColumn("day", _explode_days("start", "end"))
        runs_by_day = run_log.append(changed_runs, version)

        runs = runs_by_day.filter(f"day = {epoch_day('start')}").drop("day")
        days = runs_by_day.select("day")
        run_counts = _count_transactions(runs, event_log.rows(version + 1, days))
        new_alerts = materialize(
            run_counts.filter(col("transactions") >= min_transactions)
        )
        superseded = _find_superseded_alerts(alerts.read(version, days), new_alerts)
        alerts.upsert(
            new_alerts.selectExpr("*", "false AS removed").union(
                superseded.selectExpr("*", "true")
            ),
            version,
        )

    card_events = (
        read_feed(spark, source, pace)
        .filter(col("status").isin(APPROVED, DECLINED))
        .withColumns(
            {
                "instant": epoch_micros("trx_timestamp"),
                "declined": col("status") == DECLINED,
            }
        )
        .select(_CARD_COLUMN, "trnx_id", "instant", "declined")
    )
    run_stream(
        card_events.dropna(),
        folder,
        write_batch,
        pace,
        prepare=lambda batch: batch.distinct(),
    )
    return alerts.read()
