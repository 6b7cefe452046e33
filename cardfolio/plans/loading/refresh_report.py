"""Incrementally load the fact table, then build a spend report from the updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardfolio.functions.dates import truncate_to_month
from cardfolio.functions.money import zero_if_null, total
from cardfolio.model import FEED, MERCHANTS, MONTH, TRANSACTIONS, WAREHOUSE_TABLES
from cardfolio.plans.loading.batches import load_batch
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.plans.scoring import with_heavy_flag
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source, read_table
from cardfolio.sources.warehouse import create_working_copy


def compute_monthly_baseline(
    portfolio: Portfolio, first_new_id: int | None
) -> DataFrame:
    """Aggregate eligible spend, heavy-spender spend and new row counts (``id >= first_new_id``) by month and category."""
    eligible_df = portfolio.eligible(portfolio.trailing()).withColumn(
        MONTH, truncate_to_month("trnx_date")
    )
    new_row_flag = zero_if_null((col("id") >= first_new_id).cast("int"))
    monthly_spend = materialize(
        portfolio.per_customer(
            eligible_df, [MONTH, "category"], sums={"added": new_row_flag}
        )
    )
    customer_totals = monthly_spend.groupBy("customer_id").agg(
        total("spend").alias("eligible_spend")
    )
    return (
        monthly_spend.join(
            with_heavy_flag(customer_totals, portfolio.assume), "customer_id"
        )
        .groupBy(MONTH, "category")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("added").alias("added"),
            total("spend").alias("baseline_spend"),
            total("spend", where=col("is_heavy")).alias("heavy_spend"),
        )
    )


def refresh_and_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feed: str | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Load the feed into the fact table, then report baseline and heavy-spender spend by month and category.

    ``output`` is the warehouse location and may be the same as the source. ``feed`` is an optional path that
    overrides the source's feed. The load only writes to month partitions with new rows, and the report only
    reads the partitions in its period. ``added`` counts the rows inserted by this run.
    """
    warehouse = create_working_copy(spark, source, output, *WAREHOUSE_TABLES, MERCHANTS)
    messages = (
        spark.read.schema(FEED.schema).parquet(feed)
        if feed
        else read_table(spark, source, FEED)
    )
    parents = {table: warehouse.read(table) for table in TRANSACTIONS.parents}
    inserted_df = load_batch(warehouse, TRANSACTIONS, messages, parents).added
    return compute_monthly_baseline(
        Portfolio(spark, warehouse.location, assume),
        inserted_df.agg(F.min("id")).first()[0],
    )
