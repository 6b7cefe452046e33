"""Partitioning and sorting of stored tables for fast reads. Each job returns control totals read from its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from cardfolio.functions.money import zero_if_null, total
from cardfolio.sources.layout import (
    ACCOUNT_LAYOUT,
    CUSTOMER_LAYOUT,
    TRANSACTION_LAYOUT,
    Layout,
)
from cardfolio.sources.scratch import output_folder
from cardfolio.sources.tables import Source, read_table


def _apply_layout(
    spark: SparkSession, source: Source, layout: Layout, location: str
) -> DataFrame:
    layout.write(read_table(spark, source, layout.table), location)
    return layout.read(spark, location)


def layout_transactions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write transactions partitioned by month, clustered by account and sorted by date within each account.

    The result is the fact table of ``output``, which loads append to and reports read. Running in place
    partitions an unpartitioned table by month, or restores the sort order after many appends.
    """
    return (
        _apply_layout(spark, source, TRANSACTION_LAYOUT, output_folder(spark, output))
        .groupBy("trnx_month", "status")
        .agg(
            count("*").alias("transactions"),
            count_distinct("account_id").alias("accounts"),
            total("trnx_amt").alias("amount"),
            F.min("trnx_date").alias("first_date"),
            F.max("trnx_date").alias("last_date"),
        )
    )


def layout_dimensions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write customers organized by country, state and city, and accounts sorted by customer."""
    location = output_folder(spark, output)
    account_counts = (
        _apply_layout(spark, source, ACCOUNT_LAYOUT, location)
        .groupBy("customer_id")
        .agg(
            count("*").alias("accounts"),
            count_if(col("account_end_date").isNull()).alias("open_accounts"),
        )
    )
    return (
        _apply_layout(spark, source, CUSTOMER_LAYOUT, location)
        .join(account_counts, "customer_id", "left")
        .groupBy("country", "state", "city")
        .agg(
            count("*").alias("customers"),
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("accounts", "open_accounts")
            ),
        )
    )
