"""Approximate distinct customer and account counts using HyperLogLog sketches.

Distinct counts are not additive, but sketches can be merged across groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    xxhash64,
)

from cardfolio.functions.dates import truncate_to_month
from cardfolio.functions.money import zero_if_null
from cardfolio.operators.subtotals import rollup_levels
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.sources.scratch import output_folder
from cardfolio.sources.tables import Source
from cardfolio.sources.versions import VersionedFolder

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14


def _hll_sketch(column: str) -> Column:
    # Hash first so that empty ids are counted; the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column), _REGISTER_BITS).alias("sketch")


def _hll_union_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct active customers by category, month and product, with rollup totals.

    ``depth`` is the number of dimensions a row is grouped by. ``transactions`` is exact.
    """
    portfolio = Portfolio(spark, source)
    keys = ["category", "trnx_month", "product_code"]
    sketches = (
        portfolio.categorized(portfolio.history())
        .withColumn("trnx_month", truncate_to_month("trnx_date"))
        .groupBy("account_id", *keys)
        .count()
        .join(portfolio.owners, "account_id")
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), _hll_sketch("customer_id"))
    )
    return rollup_levels(
        sketches,
        keys,
        "depth",
        zero_if_null(F.sum("count")).alias("transactions"),
        _hll_union_estimate().alias("customers"),
    )


def build_daily_reach_sketches(portfolio: Portfolio) -> DataFrame:
    """Return the transaction count and an HLL sketch of account ids per eligible category and day."""
    return (
        portfolio.eligible(portfolio.history())
        .filter(col("account_id").isNotNull())
        .groupBy("category", "trnx_date")
        .agg(count("*").alias("transactions"), _hll_sketch("account_id"))
    )


def estimate_rolling_reach(daily_sketches: DataFrame, days: int) -> DataFrame:
    """Count transactions and estimate distinct accounts over a rolling window of ``days`` days.

    Returns one row per category and date in ``daily_sketches``, for the window ending on that date.
    """
    return (
        daily_sketches.withColumn("later", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("category", date_add("trnx_date", "later").alias("day"))
        .agg(
            F.min("later").alias("idle"),
            F.sum("transactions").alias("transactions"),
            _hll_union_estimate().alias("accounts"),
        )
        .filter("idle = 0")
        .selectExpr("category", "day AS trnx_date", "transactions", "accounts")
    )


def approx_rolling_reach(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    days: int = 30,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Estimate distinct accounts per eligible category and date over the trailing ``days`` days.

    The daily sketches are persisted, so ``estimate_rolling_reach`` can merge them for any
    other window length without rescanning the transactions.
    """
    sketch_folder = VersionedFolder(
        spark, f"{output_folder(spark, output)}/daily_reach"
    )
    return estimate_rolling_reach(
        sketch_folder.store(
            build_daily_reach_sketches(Portfolio(spark, source, assume))
        ),
        days,
    )
