"""Daily activity patterns per account.

Transactions are pre-aggregated by account and day, so each account's window partition has at
most one row per calendar day regardless of transaction volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    unix_date,
    when,
)

from cardfolio.functions.money import round_money, zero_if_null, safe_divide, total
from cardfolio.model import APPROVED
from cardfolio.operators.joins import lookup_join
from cardfolio.plans.portfolio import Portfolio
from cardfolio.sources.tables import Source


def _daily_spend(portfolio: Portfolio) -> DataFrame:
    return (
        portfolio.history()
        .filter(col("account_id").isNotNull())
        .groupBy("account_id", "trnx_date")
        .agg(count("*").alias("transactions"), total("amount").alias("spend"))
    )


def spending_bursts(
    spark: SparkSession, source: Source, quiet_days: int = 7
) -> DataFrame:
    """Sessionize each account's spend into bursts separated by gaps longer than ``quiet_days``."""
    account_window = Window.partitionBy("account_id").orderBy("trnx_date")
    is_new_burst = col("gap") > quiet_days
    return (
        _daily_spend(Portfolio(spark, source))
        .withColumn("gap", datediff("trnx_date", lag("trnx_date").over(account_window)))
        .withColumn(
            "burst_no", (count_if(is_new_burst).over(account_window) + 1).cast("int")
        )
        .groupBy("account_id", "burst_no")
        .agg(
            F.min("trnx_date").alias("start_date"),
            F.max("trnx_date").alias("end_date"),
            count("*").cast("int").alias("active_days"),
            F.sum("transactions").alias("transactions"),
            total("spend").alias("spend"),
            F.max(when(is_new_burst, col("gap"))).alias("gap_days"),
        )
    )


def peak_spend_against_limit(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Compare each account's peak spend over a rolling window of ``days`` days with its product's credit limit."""
    portfolio = Portfolio(spark, source)
    product_limits = portfolio.products.select(
        "product_code", col("credit_line").alias("credit_limit")
    )
    account_limits = lookup_join(
        portfolio.accounts, product_limits, "product_code", spread_by="account_id"
    )
    rolling_window = (
        Window.partitionBy("account_id")
        .orderBy(unix_date("trnx_date"))
        .rangeBetween(1 - days, 0)
    )
    return (
        _daily_spend(portfolio)
        .withColumn("rolling", round_money(F.sum("spend").over(rolling_window)))
        .withColumn(
            "peak_spend", F.max("rolling").over(Window.partitionBy("account_id"))
        )
        .join(account_limits.select("account_id", "credit_limit"), "account_id")
        .groupBy("account_id", "peak_spend", "credit_limit")
        .agg(
            F.min(when(col("rolling") == col("peak_spend"), col("trnx_date"))).alias(
                "peak_date"
            ),
            count_if(col("rolling") > col("credit_limit")).alias("days_over_limit"),
        )
        .withColumn("peak_ratio", safe_divide("peak_spend", "credit_limit"))
        .select(
            "account_id",
            "peak_spend",
            "peak_date",
            "credit_limit",
            "peak_ratio",
            "days_over_limit",
        )
    )


def dormant_accounts(
    spark: SparkSession, source: Source, idle_days: int = 90
) -> DataFrame:
    """Return open accounts with no approved spend for at least ``idle_days``.

    An incentive on these accounts does not cannibalize existing spend. Accounts that never spent
    count as idle from their start date. ``attempts_since`` counts non-approved transactions
    after the last approved one.
    """
    portfolio = Portfolio(spark, source)
    is_approved = col("status").eqNullSafe(APPROVED)
    # Each account's approved rows are aggregated into a single group with a null attempt_date.
    is_after_last_approved = coalesce(
        col("attempt_date") > col("last_date"), col("attempt_date").isNotNull()
    )
    activity = (
        portfolio.transactions.dropna(subset=["account_id", "trnx_date"])
        .groupBy(
            "account_id", when(~is_approved, col("trnx_date")).alias("attempt_date")
        )
        .agg(
            count("*").alias("rows"),
            F.max(when(is_approved, col("trnx_date"))).alias("last_date"),
        )
        .withColumn(
            "last_date", F.max("last_date").over(Window.partitionBy("account_id"))
        )
        .groupBy("account_id", "last_date")
        .agg(F.sum(when(is_after_last_approved, col("rows"))).alias("attempts"))
    )
    return (
        portfolio.accounts.filter(portfolio.is_open())
        .join(activity, "account_id", "left")
        .select(
            "account_id",
            "customer_id",
            "product_code",
            "last_date",
            datediff(
                portfolio.as_of, coalesce("last_date", "account_start_date")
            ).alias("idle_days"),
            zero_if_null("attempts").alias("attempts_since"),
        )
        .filter(col("idle_days").isNull() | (col("idle_days") >= idle_days))
    )
