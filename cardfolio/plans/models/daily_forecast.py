"""A seasonal forecast of the whole portfolio's daily spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from cardfolio.functions.money import zero_if_null, safe_divide, total
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.sources.tables import Source

# Exactly 52 weeks, so year-over-year comparisons fall on the same weekday.
_SEASONAL_LAG_DAYS = 364

# Transaction count at which last year's seasonal effect gets 50% weight.
_SHRINKAGE_PRIOR = 500


def forecast_daily_spend(daily_spend: DataFrame, horizon_days: int) -> DataFrame:
    """Return actual and predicted spend per ``category`` and ``test_day`` over the last ``horizon_days``.

    ``daily_spend`` has ``spend`` and ``transactions`` per ``category`` and ``ago``. Both ``ago`` and
    ``test_day`` count days back from the reporting date, and missing days count as zero spend. A prediction is
    the mean for the same weekday over the past year, adjusted by the seasonal effect of the surrounding two
    weeks a year earlier. Test days are held out and contribute only to ``actual_spend``.
    """
    days_ago = col("ago")
    test_day = col("test_day")
    history_days = F.max("oldest") - horizon_days + 1

    def count_full_weeks(offset_days: int, days: Column) -> Column:
        return least(floor((days - offset_days) / 7), lit(_SEASONAL_LAG_DAYS // 7))

    def is_in_lookback(offset_days: int, min_weeks: int) -> Column:
        weeks = greatest(
            count_full_weeks(offset_days, col("oldest") - horizon_days + 1),
            lit(min_weeks),
        )
        return (days_ago - horizon_days - offset_days).between(0, 7 * weeks - 1)

    weekday_spend = total(
        "spend", where=is_in_lookback(0, 1) & (days_ago % 7 == test_day % 7)
    )
    weekday_mean = safe_divide(
        weekday_spend, greatest(count_full_weeks(0, history_days), lit(1))
    )

    in_seasonal_window = (days_ago - test_day - _SEASONAL_LAG_DAYS).between(-7, 6) & (
        days_ago >= horizon_days
    )
    prior_year_mean = safe_divide(
        total("spend", where=is_in_lookback(_SEASONAL_LAG_DAYS, 0)),
        7 * count_full_weeks(_SEASONAL_LAG_DAYS, history_days),
    )
    seasonal_effect = when(
        prior_year_mean > 0,
        safe_divide(total("spend", where=in_seasonal_window), 14 * prior_year_mean) - 1,
    )
    sample_size = F.sum(when(in_seasonal_window, col("transactions")))
    predicted = weekday_mean * (
        1
        + zero_if_null(seasonal_effect * sample_size / (sample_size + _SHRINKAGE_PRIOR))
    )

    return (
        daily_spend.withColumn(
            "oldest", F.max(days_ago).over(Window.partitionBy("category"))
        )
        .withColumn("test_day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .groupBy("category", "test_day")
        .agg(
            total("spend", where=days_ago == test_day).alias("actual_spend"),
            greatest(predicted, lit(0.0)).alias("predicted_spend"),
        )
    )


def daily_baseline_forecast(
    spark: SparkSession,
    source: Source,
    horizon_days: int = 28,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Forecast daily spend per eligible category over the last ``horizon_days``, using only earlier history."""
    portfolio = Portfolio(spark, source, assume)
    all_categories = spark.range(1, numPartitions=1).select(
        explode(lit(list(assume.categories))).alias("category")
    )
    daily_spend = (
        portfolio.with_owner(
            portfolio.eligible(
                portfolio.history().filter(col("trnx_date") <= portfolio.as_of)
            )
        )
        .groupBy("category", datediff(portfolio.as_of, "trnx_date").alias("ago"))
        .agg(total("amount").alias("spend"), count("*").alias("transactions"))
        .unionByName(all_categories, allowMissingColumns=True)
    )
    return (
        forecast_daily_spend(daily_spend, horizon_days)
        .withColumn("trnx_date", date_sub(portfolio.as_of, "test_day"))
        .filter(col("trnx_date").isNotNull())
        .select("category", "trnx_date", "actual_spend", "predicted_spend")
    )
