"""Incremental spend associated with higher cashback, estimated by exact matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    sqrt,
    var_samp,
    when,
)

from cardfolio.functions.labels import age_band
from cardfolio.functions.money import zero_if_null, safe_divide
from cardfolio.operators.joins import lookup_join
from cardfolio.plans.portfolio import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    Portfolio,
    filter_trailing_window,
)
from cardfolio.plans.scoring import INACTIVE, with_segments
from cardfolio.sources.tables import Source

_MATCHING_COVARIATES = ("segment", "spend_band", "age_band", "several_accounts")


def build_matching_cohort(portfolio: Portfolio) -> DataFrame:
    """Return the covariates, ``rate`` and ``outcome`` of customers who held a card at the start of the period.

    ``rate`` is the highest cashback rate among their open accounts, and ``outcome`` is their eligible spend
    in the period. Segment and spend band come from the prior period to avoid outcome leakage.
    """
    assume = portfolio.assume
    period_start = add_months(portfolio.as_of, -assume.months)
    open_accounts = portfolio.accounts.filter(
        coalesce(col("account_start_date") <= period_start, lit(True))
        & coalesce(col("account_end_date") > period_start, lit(True))
    )
    rates = portfolio.products.select("product_code", "cashback_pct").dropna()
    account_features = (
        lookup_join(
            open_accounts, rates, "product_code", "inner", spread_by="account_id"
        )
        .groupBy("customer_id")
        .agg(
            F.max("cashback_pct").alias("rate"),
            (count("*") > 1).alias("several_accounts"),
        )
    )
    prior_transactions = filter_trailing_window(
        portfolio.transactions, period_start, assume.months
    )
    prior_totals = with_segments(portfolio.per_customer(prior_transactions), assume)
    current_totals = portfolio.per_customer(portfolio.eligible(portfolio.trailing()))
    # Bucket spend on a log2 scale so that corporate accounts are never matched with households.
    spend_band = floor(log2(greatest("spend", lit(1)))).alias("spend_band")
    return (
        account_features.join(portfolio.customers, "customer_id")
        .join(
            prior_totals.select("customer_id", "segment", spend_band),
            "customer_id",
            "left",
        )
        .join(current_totals, "customer_id", "left")
        .select(
            coalesce("segment", lit(INACTIVE)).alias("segment"),
            "spend_band",
            age_band(col("customer_age")).alias("age_band"),
            "several_accounts",
            "rate",
            zero_if_null("spend").alias("outcome"),
        )
    )


def estimate_matched_difference(
    customers: DataFrame, is_high_rate: Column
) -> DataFrame:
    """Estimate the spend difference between matched high-rate and low-rate customers in each segment.

    Differences are computed within strata of identical covariates and averaged, weighted by each stratum's
    high-rate customer count. A rate group with a single customer uses the segment's pooled variance.
    Customers in strata that lack either group are counted as unmatched.
    """

    def build_group_aggs(group: str, in_group: Column) -> list[Column]:
        outcome = when(in_group, col("outcome"))
        return [
            count(outcome).alias(f"{group}_n"),
            avg(outcome).cast("double").alias(f"{group}_spend"),
            avg(when(in_group, col("rate"))).cast("double").alias(f"{group}_rate"),
            var_samp(outcome).alias(f"{group}_variance"),
        ]

    is_matched = (col("high_n") > 0) & (col("low_n") > 0)
    weight = when(is_matched, col("high_n").cast("double"))

    def weighted_mean(value: Column) -> Column:
        return F.round(F.sum(weight * value) / F.sum(weight), 4)

    variance = F.sum(weight * weight * (col("high_noise") + col("low_noise")))
    strata = customers.groupBy(*_MATCHING_COVARIATES).agg(
        *build_group_aggs("high", is_high_rate), *build_group_aggs("low", ~is_high_rate)
    )
    groups = ("high", "low")
    segment_window = Window.partitionBy("segment")
    degrees_of_freedom = {
        group: greatest(col(f"{group}_n") - 1, lit(0)) for group in groups
    }
    sum_of_squares = sum(
        degrees_of_freedom[group] * zero_if_null(f"{group}_variance")
        for group in groups
    )
    pooled_variance = safe_divide(
        F.sum(sum_of_squares).over(segment_window),
        F.sum(sum(degrees_of_freedom.values())).over(segment_window),
    )
    sampling_variances = {
        f"{group}_noise": safe_divide(
            coalesce(f"{group}_variance", pooled_variance), f"{group}_n"
        )
        for group in groups
    }
    strata = strata.withColumns(sampling_variances)
    return strata.groupBy("segment").agg(
        F.sum(when(is_matched, col("high_n")).otherwise(0)).alias(
            "high_rate_customers"
        ),
        F.sum(when(is_matched, col("low_n")).otherwise(0)).alias("low_rate_customers"),
        F.sum(when(is_matched, 0).otherwise(col("high_n") + col("low_n"))).alias(
            "unmatched_customers"
        ),
        weighted_mean(col("high_rate") - col("low_rate")).alias("rate_gap_pct"),
        weighted_mean(col("low_spend")).alias("baseline_spend"),
        weighted_mean(col("high_spend") - col("low_spend")).alias("extra_spend"),
        F.round(sqrt(variance) / F.sum(weight), 4).alias("std_error"),
    )


def incremental_spend_estimate(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Estimate incremental eligible spend per customer, by segment, for cards paying at least the offer rate.

    Holders of these cards are matched to holders of lower-rate cards on prior-period segment and spend
    band, age band and whether they have multiple accounts. Customers self-select their cards, so the
    estimate is observational: interpret it alongside ``std_error`` and validate it with a holdout group.
    """
    customers = build_matching_cohort(Portfolio(spark, source, assume))
    return estimate_matched_difference(
        customers, col("rate") >= assume.rate_pct
    ).withColumns(
        {
            "extra_spend_per_point": safe_divide("extra_spend", "rate_gap_pct"),
            "is_significant": F.abs("extra_spend") > 1.96 * col("std_error"),
        }
    )
