"""Cost comparisons between cheaper offer designs and the flat-rate offer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    some,
    struct,
    when,
)

from cardfolio.functions.dates import truncate_to_month
from cardfolio.functions.money import (
    exact_percent,
    round_money,
    zero_if_null,
    percent_of,
    total,
)
from cardfolio.plans.portfolio import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    Portfolio,
    filter_trailing_window,
)
from cardfolio.plans.scoring import with_heavy_flag
from cardfolio.sources.tables import Source


def cashback_cap_scenarios(
    spark: SparkSession,
    source: Source,
    monthly_caps: Sequence[int] = (5, 10, 25, 50, 100),
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute offer cost and cannibalization for each cap on a customer's cashback per calendar month.

    A cap affects only the highest spenders, so the result shows how much cost it saves and how many
    customers it affects. ``saving`` is relative to the uncapped offer.
    """
    portfolio = Portfolio(spark, source, assume)
    transactions = portfolio.eligible(portfolio.trailing()).withColumn(
        "trnx_month", truncate_to_month("trnx_date")
    )
    uncapped_cashback = exact_percent("spend", assume.rate_pct)
    scenarios = [
        struct(
            lit(cap).alias("monthly_cap"),
            some(uncapped_cashback > cap).alias("is_capped"),
            F.sum(least(uncapped_cashback, lit(cap))).alias("paid"),
        )
        for cap in monthly_caps
    ]
    customers = (
        portfolio.per_customer(transactions, ["trnx_month"])
        .groupBy("customer_id")
        .agg(
            total("spend").alias("eligible_spend"), array(*scenarios).alias("scenarios")
        )
    )
    return (
        with_heavy_flag(customers.drop("customer_id"), assume)
        .select("eligible_spend", "is_heavy", inline("scenarios"))
        .groupBy("monthly_cap")
        .agg(
            count("*").alias("customers"),
            count_if("is_capped").alias("capped_customers"),
            total("paid").alias("cashback_cost"),
            total("paid", where=col("is_heavy")).alias("cannibalized"),
            round_money(
                percent_of(total("eligible_spend"), assume.rate_pct) - total("paid")
            ).alias("saving"),
        )
    )


def growth_only_offer_cost(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute the offer cost if cashback is paid only on each customer's spend growth over the prior period.

    Returns one row per eligible-spend ``score``, with heavy spenders in the highest. No offer ran during
    the period, so ``growth_only_cost`` is what this design would still pay for organic growth.
    """
    portfolio = Portfolio(spark, source, assume)
    transactions = portfolio.eligible(
        filter_trailing_window(
            portfolio.transactions, portfolio.as_of, 2 * assume.months
        )
    )
    is_current_period = col("trnx_date") > add_months(portfolio.as_of, -assume.months)
    sums = {
        "eligible_spend": when(is_current_period, col("amount")),
        "earlier_spend": when(~is_current_period, col("amount")),
    }
    customers = (
        portfolio.per_customer(transactions, sums=sums)
        .select(*sums)
        .filter(col("eligible_spend").isNotNull())
    )

    growth = col("eligible_spend") - greatest(zero_if_null("earlier_spend"), lit(0))
    return (
        with_heavy_flag(customers, assume)
        .groupBy("score")
        .agg(
            count("*").alias("customers"),
            count_if(growth > 0).alias("growing_customers"),
            total("eligible_spend").alias("eligible_spend"),
            total(growth, where=growth > 0).alias("growth_spend"),
        )
        .withColumn("cashback_cost", percent_of("eligible_spend", assume.rate_pct))
        .withColumn("growth_only_cost", percent_of("growth_spend", assume.rate_pct))
    )
