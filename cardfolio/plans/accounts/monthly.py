"""Monthly account spend trends, statements and cohort activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    greatest,
    lag,
    least,
    lit,
    min_by,
    struct,
)

from cardfolio.functions.dates import truncate_to_month, calendar_months_between
from cardfolio.functions.money import round_money, zero_if_null, safe_divide, total
from cardfolio.operators.joins import expand_rows, lookup_join
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.sources.tables import Source


def account_spend_trend(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return monthly spend, its running total and its change for each open account.

    Months without spend are omitted, so the change is relative to the previous month with spend.
    """
    portfolio = Portfolio(spark, source, assume)
    open_accounts = portfolio.accounts.filter(portfolio.is_open()).select(
        "account_id", "customer_id"
    )
    customer_ids = portfolio.customers.select("customer_id")
    valid_accounts = lookup_join(
        open_accounts, customer_ids, "customer_id", "left_semi", spread_by="account_id"
    )
    account_window = Window.partitionBy("account_id").orderBy("trnx_month")
    return (
        portfolio.trailing()
        .groupBy("account_id", truncate_to_month("trnx_date").alias("trnx_month"))
        .agg(total("amount").alias("spend"))
        .join(valid_accounts, "account_id", "left_semi")
        .withColumns(
            {
                "running_spend": round_money(F.sum("spend").over(account_window)),
                "previous_month": lag("trnx_month").over(account_window),
                "spend_change": round_money(
                    col("spend") - lag("spend").over(account_window)
                ),
            }
        )
    )


def monthly_account_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Build a statement for every month each account was open, including months without activity.

    Only months within the transaction table's date range are covered. ``opening_balance`` is the
    balance reported with the month's first approved transaction.
    """
    portfolio = Portfolio(spark, source)
    min_date, max_date = portfolio.transactions.agg(
        F.min("trnx_date"), F.max("trnx_date")
    ).first()
    start_date = greatest("account_start_date", lit(min_date).cast("date"))
    end_date = least("account_end_date", lit(max_date).cast("date"))
    accounts = portfolio.accounts.filter(
        col("account_start_date").isNotNull() & lit(max_date is not None)
    )
    month_spine = expand_rows(
        accounts, calendar_months_between(start_date, end_date) + 1, "nth"
    ).select(
        "account_id",
        add_months(truncate_to_month(start_date), col("nth") - 1).alias(
            "statement_month"
        ),
    )

    amount_cols = {
        "spend": "trnx_amt",
        "fees": "fees",
        "interest": "interest",
        "credits": "credits",
    }
    activity = (
        portfolio.history()
        .groupBy("account_id", truncate_to_month("trnx_date").alias("statement_month"))
        .agg(
            count("*").alias("transactions"),
            *(F.sum(column).alias(name) for name, column in amount_cols.items()),
            min_by("previous_balance", struct("trnx_date", "id")).alias(
                "opening_balance"
            ),
        )
    )
    net_charges = (
        zero_if_null("spend")
        + zero_if_null("fees")
        + zero_if_null("interest")
        - zero_if_null("credits")
    )
    return month_spine.join(activity, ["account_id", "statement_month"], "left").select(
        "account_id",
        "statement_month",
        *(zero_if_null(name).alias(name) for name in ("transactions", *amount_cols)),
        round_money(net_charges).alias("net_charges"),
        "opening_balance",
    )


def account_cohort_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate active accounts and spend by opening-month cohort and months on book.

    Transactions dated before the account's start date are excluded.
    """
    portfolio = Portfolio(spark, source)
    accounts = portfolio.accounts.filter(col("account_start_date").isNotNull()).select(
        "account_id",
        "account_start_date",
        truncate_to_month("account_start_date").alias("cohort_month"),
    )
    cohort_sizes = accounts.groupBy("cohort_month").agg(
        count("*").alias("cohort_accounts")
    )
    return (
        portfolio.history()
        .groupBy("account_id", "trnx_date")
        .agg(total("amount").alias("spend"))
        .join(accounts, "account_id")
        .filter(col("trnx_date") >= col("account_start_date"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "trnx_date").alias(
                "months_on_book"
            ),
        )
        .agg(
            count_distinct("account_id").alias("active_accounts"),
            total("spend").alias("spend"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_on_book",
            "cohort_accounts",
            "active_accounts",
            safe_divide("active_accounts", "cohort_accounts").alias("active_share"),
            "spend",
        )
    )
