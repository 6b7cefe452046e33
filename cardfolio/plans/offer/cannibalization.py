"""Projected offer cost and cannibalization (cashback paid to customers who already spend heavily)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, struct, when

from cardfolio.functions.dates import truncate_to_month
from cardfolio.functions.money import (
    exact_percent,
    round_money,
    zero_if_null,
    percent_of,
    safe_divide,
    total,
)
from cardfolio.operators.joins import lookup_join
from cardfolio.operators.quantiles import quantile_cutoffs
from cardfolio.operators.subtotals import rollup_levels
from cardfolio.plans.offer.baseline import spend_by_segment
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.plans.scoring import with_heavy_flag
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source


def _mark_heavy(
    totals: DataFrame, group_cols: Sequence[str], assume: Assumptions
) -> DataFrame:
    """Add ``is_heavy`` to totals by customer and ``group_cols``, based on each customer's overall ``eligible_spend``."""
    totals = materialize(totals)
    customers = totals.groupBy("customer_id").agg(
        round_money(F.sum("eligible_spend")).alias("eligible_spend")
    )
    heavy_customers = (
        with_heavy_flag(customers, assume)
        .filter("is_heavy")
        .select("customer_id", "is_heavy")
    )
    return lookup_join(
        totals, heavy_customers, "customer_id", spread_by=group_cols
    ).fillna({"is_heavy": False})


def cashback_cannibalization(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute offer cost and cannibalization by category and value segment.

    ``cannibalized`` is the cashback on spend that the top quintile of spenders already generates without
    an incentive. A customer can appear in both categories.
    """
    return (
        spend_by_segment(Portfolio(spark, source, assume))
        .withColumnRenamed("spend", "baseline_spend")
        .withColumn("cashback_cost", percent_of("baseline_spend", assume.rate_pct))
        .withColumn("cannibalized", percent_of("heavy_spend", assume.rate_pct))
    )


def portfolio_report(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Report spend, revenue, existing rewards and offer cost by card product, with a grand total.

    Revenue is the sum of fees, interest and any assumed interchange. ``cannibalized_share`` is the
    share of revenue that would be paid to heavy spenders as cashback.
    """
    portfolio = Portfolio(spark, source, assume)
    sums = {
        "eligible_spend": when(portfolio.is_eligible(), col("amount")),
        "charges": zero_if_null("fees") + zero_if_null("interest"),
    }
    totals = portfolio.per_customer(
        portfolio.categorized(portfolio.trailing()), ["product_code"], sums
    )
    product_totals = (
        _mark_heavy(totals.drop("transactions", "last_date"), ["product_code"], assume)
        .groupBy("product_code")
        .agg(
            *(
                total(name).alias(name)
                for name in ("spend", "eligible_spend", "charges")
            ),
            total("eligible_spend", where=col("is_heavy")).alias("heavy_spend"),
        )
        .join(
            portfolio.products.select("product_code", "cashback_pct"),
            "product_code",
            "left",
        )
    )
    report = rollup_levels(
        product_totals,
        ["product_code"],
        "level",
        total("spend").alias("spend"),
        total("eligible_spend").alias("eligible_spend"),
        round_money(
            total("charges") + exact_percent(total("spend"), assume.interchange_pct)
        ).alias("revenue"),
        total(exact_percent("spend", col("cashback_pct"))).alias("existing_rewards"),
        percent_of(total("eligible_spend"), assume.rate_pct).alias("cashback_cost"),
        percent_of(total("heavy_spend"), assume.rate_pct).alias("cannibalized"),
    )
    return report.selectExpr("level = 0 AS is_total", "* EXCEPT (level)").withColumn(
        "cannibalized_share", safe_divide("cannibalized", "revenue")
    )


def monthly_cannibalization(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute offer cost and cannibalization by merchant code and month, for budgeting.

    Heavy spenders are classified once over the whole period.
    """
    portfolio = Portfolio(spark, source, assume)
    group_cols = ["merchant_code", "trnx_month"]
    transactions = portfolio.eligible(portfolio.trailing()).withColumn(
        "trnx_month", truncate_to_month("trnx_date")
    )
    totals = portfolio.per_customer(transactions, group_cols).select(
        "customer_id", *group_cols, col("spend").alias("eligible_spend")
    )
    cumulative_heavy_spend = F.sum("heavy_spend").over(
        Window.partitionBy("merchant_code").orderBy("trnx_month")
    )
    return (
        _mark_heavy(totals, group_cols, assume)
        .groupBy(*group_cols)
        .agg(
            total("eligible_spend").alias("baseline_spend"),
            total("eligible_spend", where=col("is_heavy")).alias("heavy_spend"),
        )
        .withColumn("cashback_cost", percent_of("baseline_spend", assume.rate_pct))
        .withColumn("cannibalized", percent_of("heavy_spend", assume.rate_pct))
        .withColumn(
            "cannibalized_to_date", percent_of(cumulative_heavy_spend, assume.rate_pct)
        )
    )


def cannibalization_sensitivity(
    spark: SparkSession,
    source: Source,
    rate_pcts: Sequence[int] = (1, 2, 3, 4, 5),
    top_pcts: Sequence[int] = (1, 5, 10, 20, 30, 50),
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute offer cost and cannibalization for each combination of cashback rate and heavy-spender cutoff.

    ``top_pcts`` must be between 1 and 99. Customers with equal spend fall on the same side of a cutoff.
    """
    portfolio = Portfolio(spark, source, assume)
    customer_spend = materialize(
        portfolio.per_customer(portfolio.eligible(portfolio.trailing())).select("spend")
    )
    spend = col("spend")
    cutoffs = quantile_cutoffs(
        customer_spend, {"spend": spend}, [100 - top_pct for top_pct in top_pcts], 100
    )["spend"]
    scenarios = [
        struct(
            lit(top_pct).alias("top_pct"),
            count_if(spend > cutoff).alias("heavy_customers"),
            F.min(when(spend > cutoff, spend)).alias("heavy_floor"),
            total(spend, where=spend > cutoff).alias("heavy_spend"),
        )
        for top_pct, cutoff in zip(top_pcts, cutoffs)
    ]
    return (
        customer_spend.agg(
            total(spend).alias("eligible_spend"), array(*scenarios).alias("cuts")
        )
        .withColumn("cut", explode("cuts"))
        .withColumn("rate_pct", explode(lit(list(rate_pcts))))
        .select(
            "rate_pct",
            "cut.*",
            percent_of("eligible_spend", col("rate_pct")).alias("cashback_cost"),
            percent_of("cut.heavy_spend", col("rate_pct")).alias("cannibalized"),
        )
    )
