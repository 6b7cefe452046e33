"""Approximate quantiles, heavy hitters and totals that avoid a full sort or exact count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    sqrt,
    struct,
)

from cardfolio.functions.hashing import DEFAULT_SEED, stable_random_int
from cardfolio.functions.money import round_money, zero_if_null, total
from cardfolio.plans.customers.rfm import rfm_metrics
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, OTHER, Assumptions, Portfolio
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source

# With this many counters, a frequent-items sketch has a count error below 0.04% of the total rows.
_COUNTERS = 10_000

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def approx_rfm_cutoffs(
    spark: SparkSession,
    source: Source,
    pcts: Sequence[int] = (20, 40, 60, 80),
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Estimate RFM percentile cutoffs (quintiles by default) for scoring individual customers.

    Each cutoff is an observed value whose rank is within 0.01% of the target rank.
    """
    metrics = ("recency", "frequency", "monetary")
    probabilities = [pct / 100 for pct in pcts]
    cutoff_exprs = [
        struct(
            lit(name).alias("metric"),
            percentile_approx(name, probabilities, 10_000)
            .cast("array<decimal(20,2)>")
            .alias("cutoffs"),
        )
        for name in metrics
    ]
    return (
        rfm_metrics(spark, source, assume)
        .agg(count("*").alias("customers"), array(*cutoff_exprs).alias("boundaries"))
        .select("customers", inline("boundaries"))
        .select("metric", "customers", posexplode("cutoffs").alias("place", "cutoff"))
        .select(
            "metric", get(lit(list(pcts)), "place").alias("pct"), "customers", "cutoff"
        )
    )


def approx_busiest_keys(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = (
        "account_id",
        "credit_card_number",
        "ip_address",
        "location_zipcode",
    ),
    share: float = 0.005,
) -> DataFrame:
    """Find heavy hitters by transaction count in one pass, using fixed-size sketches.

    Returns every value that occurs in more than ``share`` of the rows, and none below half that share.
    """
    if share * _COUNTERS < 16:
        raise ValueError(f"The sketch cannot tell shares below {16 / _COUNTERS} apart.")
    threshold = 0.75 * share
    top_k = math.ceil(2 / share)
    sketches = [
        expr(f"approx_top_k_accumulate(CAST({name} AS STRING), {_COUNTERS}) AS {name}")
        for name in columns
    ]
    top_k_exprs = [
        struct(
            lit(name).alias("column_name"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}, {_COUNTERS}), {top_k}) AS leaders"
            ),
        )
        for name in columns
    ]
    return (
        Portfolio(spark, source)
        # Spark cannot combine zero sketches, so add a placeholder row (excluded from the count) to guarantee one.
        .transactions.unionByName(
            spark.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
        )
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(count("id").alias("rows"), *sketches)
        .agg(F.sum("rows").alias("total_rows"), array(*top_k_exprs).alias("columns"))
        .select("total_rows", inline("columns"))
        .select("column_name", "total_rows", inline("leaders"))
        .filter(
            col("item").isNotNull() & (col("count") >= threshold * col("total_rows"))
        )
        .selectExpr(
            "column_name", "item AS key_value", "total_rows", "count AS estimated_rows"
        )
    )


def sampled_baseline_estimate(
    spark: SparkSession,
    source: Source,
    one_in: int = 10,
    seed: int = DEFAULT_SEED,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Estimate baseline spend per category and its standard error from a random sample.

    Transactions are sampled before any join, with probability 1/``one_in`` based on a hash of
    the id. The total and its variance use the Horvitz-Thompson estimator.
    """
    portfolio = Portfolio(spark, source, assume)
    sample = portfolio.trailing().filter(
        stable_random_int("baseline", col("id"), one_in, seed) == 0
    )
    estimates = materialize(
        portfolio.categorized(portfolio.with_owner(sample))
        .groupBy("category")
        .agg(
            count("*").alias("sample_rows"),
            round_money(total("amount") * one_in).alias("spend_estimate"),
            sqrt(
                F.sum(col("amount") * col("amount")).cast("double")
                * one_in
                * (one_in - 1)
            ).alias("std_error"),
        )
    )

    # Scan the full table only if a category is missing from the sample, to check whether it has any transactions.
    named_categories = (
        portfolio.merchants.filter(col("category") != OTHER)
        .select("category")
        .distinct()
    )
    if estimates.count() == named_categories.count() + 1:
        return estimates
    observed_categories = portfolio.per_customer(
        portfolio.categorized(portfolio.trailing()), ["category"]
    ).select("category")
    all_estimates = observed_categories.distinct().join(estimates, "category", "left")
    return all_estimates.select(
        "category", *(zero_if_null(name).alias(name) for name in estimates.columns[1:])
    )
