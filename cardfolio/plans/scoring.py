"""Quantile-based customer scoring: RFM scores, value segments and heavy spenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_date, when

from cardfolio.operators.quantiles import with_quantile_scores
from cardfolio.plans.portfolio import Assumptions, Portfolio
from cardfolio.sources.scratch import materialize

HIGH = "HIGH"
LOW = "LOW"
INACTIVE = "INACTIVE"


def with_segments(
    totals: DataFrame,
    assume: Assumptions,
    group: Column | None = None,
    **extra_metrics: Column,
) -> DataFrame:
    """Add the three RFM scores, ``score_total`` and ``segment`` to per-customer totals.

    Customers are scored within their ``group``, if one is given. ``extra_metrics`` are scored
    in the same pass. The totals are materialized to avoid recomputation.
    """
    rfm_metrics = {
        "r_score": unix_date("last_date"),
        "f_score": col("transactions"),
        "m_score": col("spend"),
    }
    return (
        with_quantile_scores(
            materialize(totals), {**rfm_metrics, **extra_metrics}, assume.bins, group
        )
        .withColumn("score_total", col("r_score") + col("f_score") + col("m_score"))
        .withColumn(
            "segment",
            when(col("score_total") >= assume.high_value_score, HIGH).otherwise(LOW),
        )
    )


def build_customer_segments(portfolio: Portfolio) -> DataFrame:
    """Return the totals, scores and segment of each customer active in the trailing window."""
    return with_segments(portfolio.per_customer(portfolio.trailing()), portfolio.assume)


def with_heavy_flag(totals: DataFrame, assume: Assumptions) -> DataFrame:
    """Add the quantile ``score`` of each customer's ``eligible_spend`` and flag the top bin as ``is_heavy``."""
    scored_df = with_quantile_scores(
        materialize(totals), {"score": col("eligible_spend")}, assume.bins
    )
    return scored_df.withColumn("is_heavy", col("score") == assume.bins)
