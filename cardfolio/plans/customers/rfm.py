"""Recency, frequency and monetary value (RFM), and the value segments derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, concat_ws, count, datediff

from cardfolio.functions.money import total
from cardfolio.plans.portfolio import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    Portfolio,
    filter_trailing_window,
)
from cardfolio.plans.scoring import INACTIVE, build_customer_segments, with_segments
from cardfolio.sources.tables import Source


def rfm_metrics(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return days since the last purchase, purchase count and spend for each active customer.

    Metrics are aggregated across all of a customer's accounts and all merchants.
    """
    portfolio = Portfolio(spark, source, assume)
    return portfolio.per_customer(portfolio.trailing()).select(
        "customer_id",
        "last_date",
        datediff(portfolio.as_of, "last_date").alias("recency"),
        col("transactions").alias("frequency"),
        col("spend").alias("monetary"),
    )


def rfm_scores(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return each active customer's RFM scores, from 1 (worst) to 5, relative to the whole portfolio.

    Scores use exact quantiles, and tied customers get the same score.
    """
    score_cols = ["r_score", "f_score", "m_score"]
    customers = build_customer_segments(Portfolio(spark, source, assume))
    return customers.select(
        "customer_id", *score_cols, concat_ws("", *score_cols).alias("rfm_code")
    )


def value_segments(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Classify each customer as HIGH or LOW value by RFM score, or INACTIVE if they have no spend."""
    portfolio = Portfolio(spark, source, assume)
    segments = build_customer_segments(portfolio).select(
        "customer_id", "score_total", "segment"
    )
    return (
        portfolio.customers.select("customer_id")
        .join(segments, "customer_id", "left")
        .fillna({"segment": INACTIVE})
    )


def segment_migration(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Count customer transitions between value segments from the previous period to the current one.

    Each period is scored independently. Every customer is counted in exactly one transition.
    """
    portfolio = Portfolio(spark, source, assume)
    transactions = filter_trailing_window(
        portfolio.transactions, portfolio.as_of, 2 * assume.months
    ).withColumn(
        "is_later", col("trnx_date") > add_months(portfolio.as_of, -assume.months)
    )
    scored = with_segments(
        portfolio.per_customer(transactions, ["is_later"]), assume, col("is_later")
    )
    previous_period = scored.filter("NOT is_later").selectExpr(
        "customer_id", "segment AS from_segment", "spend AS earlier"
    )
    current_period = scored.filter("is_later").selectExpr(
        "customer_id", "segment AS to_segment", "spend AS later"
    )
    return (
        portfolio.customers.join(previous_period, "customer_id", "left")
        .join(current_period, "customer_id", "left")
        .fillna(INACTIVE, ["from_segment", "to_segment"])
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("customers"),
            total("earlier").alias("earlier_spend"),
            total("later").alias("later_spend"),
        )
    )
