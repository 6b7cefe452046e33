"""Baseline spend without the offer, by category, segment and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from cardfolio.functions.money import (
    round_money,
    zero_if_null,
    percent_of,
    safe_divide,
    total,
)
from cardfolio.operators.quantiles import with_quantile_scores
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.plans.scoring import with_heavy_flag, with_segments
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source


def _build_category_columns(
    assume: Assumptions, measure: str, value: Column
) -> dict[str, Column]:
    """Build a ``<category>_<measure>`` column per eligible category: ``value`` on matching rows, otherwise null."""
    return {
        f"{category}_{measure}": when(col("category") == category, value)
        for category in assume.categories
    }


def spend_by_segment(portfolio: Portfolio) -> DataFrame:
    """Aggregate customers, transactions and spend by eligible category and segment, with heavy-spender subtotals.

    Each customer's RFM and category totals are computed in a single pass over the transactions,
    which avoids joining two customer-level tables.
    """
    assume = portfolio.assume
    sums = {
        "eligible_spend": when(portfolio.is_eligible(), col("amount")),
        **_build_category_columns(assume, "spend", col("amount")),
        **_build_category_columns(assume, "transactions", lit(1)),
    }
    totals = portfolio.per_customer(
        portfolio.categorized(portfolio.trailing()), sums=sums
    )
    category_structs = [
        struct(
            lit(category).alias("category"),
            col(f"{category}_transactions").alias("transactions"),
            col(f"{category}_spend").alias("spend"),
        )
        for category in assume.categories
    ]
    is_heavy = col("spend_score") == assume.bins
    return (
        with_segments(totals, assume, spend_score=col("eligible_spend"))
        .select("segment", "spend_score", inline(array(*category_structs)))
        .filter(col("transactions") > 0)
        .groupBy("category", "segment")
        .agg(
            count("*").alias("customers"),
            F.sum("transactions").alias("transactions"),
            total("spend").alias("spend"),
            count_if(is_heavy).alias("heavy_customers"),
            total("spend", where=is_heavy).alias("heavy_spend"),
        )
    )


def baseline_spend(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Aggregate the period's spend, transactions and customers by category (shopping, travel and other)."""
    portfolio = Portfolio(spark, source, assume)
    category_totals = (
        portfolio.per_customer(
            portfolio.categorized(portfolio.trailing()), ["category"]
        )
        .groupBy("category")
        .agg(
            total("spend").alias("spend"),
            F.sum("transactions").alias("transactions"),
            count("*").alias("customers"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per category.
    total_spend = F.sum("spend").over(Window.partitionBy())
    return category_totals.withColumns(
        {
            "avg_ticket": safe_divide("spend", "transactions"),
            "spend_share": safe_divide("spend", total_spend),
        }
    )


def spend_distribution(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Break down each eligible category's spend by customer value segment."""
    share = safe_divide("spend", F.sum("spend").over(Window.partitionBy("category")))
    return spend_by_segment(Portfolio(spark, source, assume)).select(
        "category",
        "segment",
        "customers",
        "transactions",
        "spend",
        share.alias("category_share"),
    )


def heavy_spenders(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return eligible spend per customer and flag the top quintile, who spend heavily without an incentive."""
    portfolio = Portfolio(spark, source, assume)
    sums = _build_category_columns(assume, "spend", col("amount"))
    totals = portfolio.per_customer(
        portfolio.eligible(portfolio.trailing()), sums=sums
    ).select(
        "customer_id",
        *(round_money(zero_if_null(name)).alias(name) for name in sums),
        col("spend").alias("eligible_spend"),
    )
    return with_heavy_flag(totals, assume)


def spend_concentration(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Aggregate each eligible category's spend by customer decile, with the cumulative share from the top decile."""
    portfolio = Portfolio(spark, source, assume)
    totals = portfolio.per_customer(
        portfolio.eligible(portfolio.trailing()), ["category"]
    )
    customer_spend = materialize(totals.select("category", "spend"))
    category_window = Window.partitionBy("category")
    cumulative_spend = F.sum("spend").over(category_window.orderBy(desc("decile")))
    return (
        with_quantile_scores(
            customer_spend, {"decile": col("spend")}, 10, col("category")
        )
        .groupBy("category", "decile")
        .agg(
            count("*").alias("customers"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
            total("spend").alias("spend"),
        )
        .withColumn(
            "top_share",
            safe_divide(cumulative_spend, F.sum("spend").over(category_window)),
        )
    )


def top_spenders_per_state(
    spark: SparkSession,
    source: Source,
    top: int = 10,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each state's top customers by eligible spend and the cashback they would earn.

    Spark applies the rank limit in each task before the shuffle, so a populous state
    does not produce a skewed partition.
    """
    portfolio = Portfolio(spark, source, assume)
    state_window = Window.partitionBy("country", "state").orderBy(
        desc("spend"), "customer_id"
    )
    return (
        portfolio.per_customer(portfolio.eligible(portfolio.trailing()))
        .join(portfolio.customers, "customer_id")
        .withColumn("spend_rank", row_number().over(state_window))
        .filter(col("spend_rank") <= top)
        .select(
            "customer_id",
            "country",
            "state",
            "spend_rank",
            col("spend").alias("eligible_spend"),
            percent_of("spend", assume.rate_pct).alias("cashback"),
        )
    )
