"""Persisted month-end snapshots of customer metrics and segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, datediff, explode, last_day, lit

from cardfolio.functions.dates import truncate_to_month, calendar_months_between
from cardfolio.operators.joins import union_all
from cardfolio.plans.portfolio import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    Portfolio,
    filter_approved,
    filter_date_range,
)
from cardfolio.plans.scoring import with_segments
from cardfolio.sources.filesystem import matching_paths
from cardfolio.sources.scratch import output_folder
from cardfolio.sources.tables import Source
from cardfolio.sources.versions import VersionedFolder

_SNAPSHOT_SCHEMA = "customer_id string, recency int, frequency bigint, monetary decimal(20,2), segment string, snapshot_date date"


def month_ends_before(day: date | None, num_months: int) -> list[date]:
    """Return the ``num_months`` month-end dates preceding the month of ``day``, oldest first."""
    month_ends: list[date] = []
    while day and len(month_ends) < num_months:
        day = day.replace(day=1) - timedelta(days=1)
        month_ends.insert(0, day)
    return month_ends


def rfm_snapshots(portfolio: Portfolio, month_ends: Sequence[date]) -> DataFrame:
    """Compute RFM metrics and segments as of each month end, in one pass over the transactions.

    Transactions are aggregated by customer and month, then each total is replicated to every
    snapshot whose lookback window includes that month.
    """
    lookback_months = portfolio.assume.months
    start_exclusive = last_day(add_months(lit(min(month_ends)), -lookback_months))
    transactions = filter_date_range(
        filter_approved(portfolio.transactions), start_exclusive, lit(max(month_ends))
    )
    totals = (
        portfolio.per_customer(
            transactions.withColumn("trnx_month", truncate_to_month("trnx_date")),
            ["trnx_month"],
        )
        # Repartition by customer first to avoid shuffling the exploded rows.
        .repartition("customer_id")
        .withColumn("snapshot_date", explode(lit(list(month_ends))))
        .filter(
            calendar_months_between("trnx_month", "snapshot_date").between(
                0, lookback_months - 1
            )
        )
        .groupBy("customer_id", "snapshot_date")
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("transactions").alias("transactions"),
            F.sum("spend").cast("decimal(20,2)").alias("spend"),
        )
    )
    return with_segments(totals, portfolio.assume, col("snapshot_date")).select(
        "snapshot_date",
        "customer_id",
        datediff("snapshot_date", "last_date").alias("recency"),
        col("transactions").alias("frequency"),
        col("spend").alias("monetary"),
        "segment",
    )


def _history_folder(spark: SparkSession, output: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{output}/rfm_history")


def read_rfm_history(spark: SparkSession, output: str) -> DataFrame:
    """Read all stored snapshots. Filters on ``snapshot_date`` benefit from partition pruning."""
    reader = spark.read.schema(_SNAPSHOT_SCHEMA)
    backfills = [
        reader.parquet(path)
        for path in _history_folder(spark, output).versions().values()
    ]
    history = union_all(backfills or [reader.parquet()])
    return history.select(
        "snapshot_date", "customer_id", "recency", "frequency", "monetary", "segment"
    )


def _list_snapshot_dates(history: VersionedFolder) -> set[date]:
    return {
        date.fromisoformat(partition_path.rpartition("=")[2])
        for version_path in history.versions().values()
        for partition_path in matching_paths(
            history.spark, f"{version_path}/snapshot_date=*"
        )
    }


def monthly_rfm_snapshots(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    snapshots: int = 12,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Backfill month-end RFM metrics and segments into a history table, and return the table.

    The table is partitioned by ``snapshot_date``. Existing snapshots are not overwritten,
    so a rerun adds only the missing ones.
    """
    portfolio = Portfolio(spark, source, assume)
    output_dir = output_folder(spark, output)
    history = _history_folder(spark, output_dir)
    missing_dates = sorted(
        set(month_ends_before(portfolio.last_day, snapshots))
        - _list_snapshot_dates(history)
    )
    if missing_dates:
        history.publish(
            rfm_snapshots(portfolio, missing_dates)
            .write.partitionBy("snapshot_date")
            .parquet
        )
    return read_rfm_history(spark, output_dir)
