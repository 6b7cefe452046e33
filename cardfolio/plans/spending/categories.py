"""Spend per category by region, month and purchase size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, month, when, year

from cardfolio.functions.dates import truncate_to_month
from cardfolio.functions.labels import five_digit_zip, zip_region
from cardfolio.functions.money import safe_divide, total
from cardfolio.operators.quantiles import exact_quantiles
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.sources.tables import Source


def spend_by_zip_region(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Aggregate spend by category and point-of-sale zip code region."""
    portfolio = Portfolio(spark, source, assume)
    return (
        portfolio.categorized(portfolio.trailing())
        .groupBy(
            "account_id",
            "category",
            five_digit_zip(col("location_zipcode")).alias("zip"),
        )
        .agg(count("*").alias("transactions"), total("amount").alias("spend"))
        .join(portfolio.owners, "account_id")
        .groupBy(zip_region(col("zip")).alias("zip_region"), "category")
        .agg(
            F.sum("transactions").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("zip").alias("zipcodes"),
            total("spend").alias("spend"),
        )
    )


def category_spend_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly spend per category year over year, to measure baseline growth without an offer.

    ``returning_customers`` counts those who also spent in the category in the same month of the prior year.
    """
    portfolio = Portfolio(spark, source)
    transactions = portfolio.categorized(portfolio.history()).withColumn(
        "trnx_month", truncate_to_month("trnx_date")
    )

    def prior_year_window(*keys: str) -> WindowSpec:
        return (
            Window.partitionBy(*keys, month("trnx_month"))
            .orderBy(year("trnx_month"))
            .rangeBetween(-1, -1)
        )

    return (
        portfolio.per_customer(transactions, ["category", "trnx_month"])
        .withColumn(
            "returned", count("*").over(prior_year_window("customer_id", "category"))
        )
        .groupBy("category", "trnx_month")
        .agg(
            total("spend").alias("spend"),
            count("*").alias("customers"),
            F.sum("returned").alias("returned"),
        )
        .withColumn("prior_spend", F.max("spend").over(prior_year_window("category")))
        .select(
            "category",
            "trnx_month",
            "spend",
            "customers",
            "prior_spend",
            (safe_divide("spend", "prior_spend") - 1).alias("growth"),
            col("returned").alias("returning_customers"),
        )
    )


def ticket_percentiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute exact percentiles of purchase size per category and card product.

    Refunds and zero amounts are excluded. Percentiles are observed amounts, with no interpolation.
    """
    portfolio = Portfolio(spark, source, assume)
    purchases = portfolio.categorized(
        portfolio.with_owner(portfolio.trailing().filter(col("trnx_amt") > 0))
    )
    group_cols = ["category", "product_code"]
    percentile_by_col = {**{f"p{pct}": pct for pct in percentiles}, "max_ticket": 100}
    return (
        exact_quantiles(
            purchases,
            "trnx_amt",
            group_cols,
            sorted(set(percentile_by_col.values())),
            100,
        )
        .groupBy(*group_cols)
        .agg(
            F.max("population").alias("transactions"),
            *(
                F.max(when(col("point") == pct, col("trnx_amt"))).alias(name)
                for name, pct in percentile_by_col.items()
            ),
        )
    )
