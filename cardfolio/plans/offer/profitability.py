"""Offer cost relative to existing product rewards and customer revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from cardfolio.functions.money import (
    exact_percent,
    round_money,
    zero_if_null,
    percent_of,
    total,
)
from cardfolio.operators.joins import lookup_join
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.sources.tables import Source


def cashback_top_up_cost(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compare the cost of stacking the offer on existing rewards with topping up each product to the offer rate.

    A missing product cashback rate is treated as zero.
    """
    portfolio = Portfolio(spark, source, assume)
    top_up_pct = greatest(lit(assume.rate_pct) - col("current_pct"), lit(0))
    return (
        portfolio.eligible(portfolio.trailing())
        .groupBy("account_id", "category", "product_code")
        .agg(total("amount").alias("spend"))
        .join(portfolio.owners, "account_id", "left_semi")
        .groupBy("category", "product_code")
        .agg(total("spend").alias("spend"))
        .join(portfolio.products, "product_code", "left")
        .select(
            "category",
            "product_code",
            "spend",
            zero_if_null("cashback_pct").cast("decimal(5,2)").alias("current_pct"),
        )
        .withColumn("top_up_pct", top_up_pct.cast("decimal(10,2)"))
        .withColumn("additional_cost", percent_of("spend", assume.rate_pct))
        .withColumn("top_up_cost", percent_of("spend", col("top_up_pct")))
    )


def customer_profitability(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute each customer's revenue net of credits and rewards, before and after the offer.

    ``turns_negative`` flags customers who become unprofitable only because of the offer. Existing
    rewards use the transaction's product rather than the account's.
    """
    portfolio = Portfolio(spark, source, assume)
    rates = portfolio.products.select("product_code", "cashback_pct")
    transactions = lookup_join(
        portfolio.categorized(portfolio.trailing()),
        rates,
        "product_code",
        spread_by="id",
    )
    sums = {
        "charges": zero_if_null("fees") + zero_if_null("interest"),
        "credits": zero_if_null("credits"),
        "rated_spend": col("amount") * col("cashback_pct"),
        "eligible_spend": when(portfolio.is_eligible(), col("amount")),
    }
    return (
        portfolio.per_customer(transactions, sums=sums)
        .select(
            "customer_id",
            round_money(
                col("charges") + exact_percent("spend", assume.interchange_pct)
            ).alias("revenue"),
            round_money("credits").alias("credits"),
            round_money(exact_percent(zero_if_null("rated_spend"), 1)).alias(
                "existing_rewards"
            ),
            percent_of(zero_if_null("eligible_spend"), assume.rate_pct).alias(
                "offer_cost"
            ),
        )
        .withColumn(
            "net_before",
            round_money(col("revenue") - col("credits") - col("existing_rewards")),
        )
        .withColumn("net_after", round_money(col("net_before") - col("offer_cost")))
        .withColumn("turns_negative", (col("net_before") >= 0) & (col("net_after") < 0))
    )
