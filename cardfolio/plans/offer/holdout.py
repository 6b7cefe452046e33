"""Stratified holdout assignment and measurement of the offer's uplift against the control group."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    lit,
    lpad,
    sqrt,
    var_samp,
    when,
)

from cardfolio.functions.hashing import DEFAULT_SEED, stable_uuid
from cardfolio.functions.money import zero_if_null, safe_divide
from cardfolio.model import CONTROL, CUSTOMERS, OFFER
from cardfolio.operators.ranking import with_global_index
from cardfolio.plans.offer.baseline import heavy_spenders
from cardfolio.plans.portfolio import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    Portfolio,
    filter_date_range,
)
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source, read_table
from cardfolio.sources.versions import VersionedFolder

# Minimum detectable effect in standard errors, for 80% power at the 5% significance level.
_MDE_STANDARD_ERRORS = 2.8


def assign_arms(
    customers: DataFrame, num_strata: int, control_pct: int, seed: int
) -> DataFrame:
    """Add ``arm``, assigning exactly ``control_pct`` percent (rounded down) of each zero-based ``stratum`` to control.

    Customers are indexed by stratum and then by a hash of their ID, and the first rows of each stratum
    go to control. Using a global index keeps a large stratum distributed across many tasks.
    """
    customer_hash = stable_uuid("holdout", col("customer_id"), seed)
    sort_key = concat(
        lpad(col("stratum").cast("string"), len(str(num_strata)), "0"), customer_hash
    )
    keyed_customers = materialize(customers.withColumn("ticket", sort_key))

    stratum_counts = dict(keyed_customers.groupBy("stratum").count().collect())
    sizes = [stratum_counts.get(stratum, 0) for stratum in range(num_strata)]
    control_cutoffs = [
        offset + size * control_pct // 100
        for offset, size in zip(accumulate(sizes, initial=0), sizes)
    ]
    is_control = col("place") <= get(lit(control_cutoffs), col("stratum"))
    indexed_customers = with_global_index(keyed_customers, "ticket", "place")
    return indexed_customers.withColumn(
        "arm", when(is_control, CONTROL).otherwise(OFFER)
    ).drop("ticket", "place")


def offer_holdout_sample(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    control_pct: int = 10,
    seed: int = DEFAULT_SEED,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Assign every customer to the offer or control arm, stratified by spend, and save the assignments.

    A customer's stratum is their eligible-spend score, or 0 if they have no eligible transactions.
    Assignment is deterministic for the same customers and seed. The saved table also records the
    reporting date as ``drawn_on``; the offer is assumed to start the next day.
    """
    assume = replace(assume, as_of=Portfolio(spark, source, assume).last_day)
    customers = (
        read_table(spark, source, CUSTOMERS)
        .join(heavy_spenders(spark, source, assume), "customer_id", "left")
        .select("customer_id", zero_if_null("score").alias("stratum"))
    )
    assignments_folder = VersionedFolder(
        spark, f"{output_folder(spark, output)}/offer_assignments"
    )
    arms = assign_arms(customers, assume.bins + 1, control_pct, seed)
    return assignments_folder.store(
        arms.withColumn("drawn_on", lit(assume.as_of).cast("date"))
    ).drop("drawn_on")


def compare_arms(outcomes: DataFrame) -> DataFrame:
    """Compute each arm's mean ``spend``, the uplift, its standard error and the minimum detectable effect by ``stratum``."""

    def build_arm_aggs(arm: str) -> list[Column]:
        spend = when(col("arm") == arm, col("spend"))
        return [
            count(spend).alias(f"{arm}_customers"),
            safe_divide(F.sum(spend), count(spend)).alias(f"{arm}_spend"),
            safe_divide(var_samp(spend), count(spend)).alias(f"{arm}_noise"),
        ]

    return (
        outcomes.groupBy("stratum")
        .agg(*build_arm_aggs(OFFER), *build_arm_aggs(CONTROL))
        .withColumn("uplift", col("offer_spend") - col("control_spend"))
        .withColumn(
            "std_error", F.round(sqrt(col("offer_noise") + col("control_noise")), 4)
        )
        .withColumn("detectable_uplift", _MDE_STANDARD_ERRORS * col("std_error"))
        .drop("offer_noise", "control_noise")
    )


def measured_offer_uplift(
    spark: SparkSession,
    source: Source,
    assignments: str | None = None,
    days: int = 90,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Measure the offer arm's spend uplift over the control arm since launch, by stratum.

    ``assignments`` is the path written by ``offer_holdout_sample`` or any table of arm assignments. A table
    without ``drawn_on`` is assumed to be ``days`` days old. If no path is given, arms are assigned as of
    ``days`` days ago. No offer ran then, so this is an A/A test: any uplift should be noise, and
    ``detectable_uplift`` shows before launch whether the control group is large enough.
    """
    portfolio = Portfolio(spark, source, assume)
    assignment_date = portfolio.last_day and portfolio.last_day - timedelta(days=days)
    if assignments:
        arms = spark.read.parquet(
            VersionedFolder(spark, assignments).current() or assignments
        )
        if "drawn_on" in arms.columns:
            assignment_date = arms.agg(F.max("drawn_on")).first()[0]
    else:
        arms = offer_holdout_sample(
            spark, source, assume=replace(assume, as_of=assignment_date)
        )
    post_launch_transactions = filter_date_range(
        portfolio.history(), lit(assignment_date).cast("date"), portfolio.as_of
    )
    outcomes = arms.join(
        portfolio.per_customer(portfolio.eligible(post_launch_transactions)),
        "customer_id",
        "left",
    )
    return compare_arms(outcomes.withColumn("spend", zero_if_null("spend")))
