"""Shared definitions for all analyses: transaction filters, customer attribution and business assumptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit

from cardfolio.functions.dates import truncate_to_month
from cardfolio.model import (
    ACCOUNTS,
    APPROVED,
    CUSTOMERS,
    MERCHANTS,
    MONTH,
    PRODUCTS,
    TRANSACTIONS,
)
from cardfolio.operators.joins import lookup_join
from cardfolio.sources.tables import Source, get_latest_month_partition, read_table

OTHER = "other"


@dataclass(frozen=True)
class Assumptions:
    """Business parameters used by the reports.

    Attributes:
        rate_pct: Proposed cashback percentage, paid on top of existing rewards.
        categories: Merchant categories eligible for the cashback.
        months: Length of the trailing window in months.
        as_of: Last day of the window. Defaults to the latest business date of any transaction.
        bins: Number of quantile bins used for scoring. Heavy spenders are those in the top bin.
        high_value_score: Minimum sum of the three RFM scores for a high-value customer.
        interchange_pct: Issuer revenue as a percentage of spend, excluding fees and interest.
    """

    rate_pct: Decimal = Decimal(3)
    categories: tuple[str, ...] = ("shopping", "travel")
    months: int = 12
    as_of: date | None = None
    bins: int = 5
    high_value_score: int = 10
    interchange_pct: Decimal = Decimal(0)

    def __post_init__(self) -> None:
        if isinstance(self.rate_pct, float) or isinstance(self.interchange_pct, float):
            raise TypeError(
                "Give rates as Decimal or int; a float would make the money inexact."
            )
        if not self.categories or self.months < 1 or self.bins < 2:
            raise ValueError(
                "At least one category, one month and two score levels are needed."
            )


DEFAULT_ASSUMPTIONS = Assumptions()


def filter_approved(transactions: DataFrame) -> DataFrame:
    """Filter to approved transactions and add ``amount``: the transaction amount, or 0 if null."""
    amount = coalesce("trnx_amt", lit(Decimal("0.00")))
    return transactions.filter(col("status") == APPROVED).withColumn("amount", amount)


def filter_date_range(
    transactions: DataFrame, start_exclusive: Column, end_inclusive: Column
) -> DataFrame:
    """Filter to ``start_exclusive < trnx_date <= end_inclusive``, pruning month partitions if present."""
    filtered_df = transactions.filter(
        (col("trnx_date") > start_exclusive) & (col("trnx_date") <= end_inclusive)
    )
    if MONTH in filtered_df.columns:
        return filtered_df.filter(
            col(MONTH).between(
                truncate_to_month(start_exclusive), truncate_to_month(end_inclusive)
            )
        )
    return filtered_df


def filter_trailing_window(
    transactions: DataFrame, as_of: Column, months: int
) -> DataFrame:
    """Filter to approved transactions in the ``months`` calendar months ending on ``as_of``."""
    return filter_date_range(
        filter_approved(transactions), add_months(as_of, -months), as_of
    )


def categorize_spend(
    df: DataFrame, merchants: DataFrame, spread_by: str = "id"
) -> DataFrame:
    """Add each row's merchant ``category``, defaulting to ``other`` for unlisted and unclassified codes."""
    joined_df = lookup_join(
        df,
        merchants.select("merchant_code", "category"),
        "merchant_code",
        spread_by=spread_by,
    )
    return joined_df.withColumn("category", coalesce("category", lit(OTHER)))


@dataclass(frozen=True)
class Portfolio:
    """Provides a source's stored tables and the base DataFrames shared by the analyses."""

    spark: SparkSession
    source: Source
    assume: Assumptions = DEFAULT_ASSUMPTIONS

    @cached_property
    def transactions(self) -> DataFrame:
        return read_table(self.spark, self.source, TRANSACTIONS)

    @cached_property
    def accounts(self) -> DataFrame:
        return read_table(self.spark, self.source, ACCOUNTS)

    @cached_property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.source, CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.source, PRODUCTS)

    @cached_property
    def merchants(self) -> DataFrame:
        return read_table(self.spark, self.source, MERCHANTS)

    @cached_property
    def last_day(self) -> date | None:
        """The reporting date: the configured ``as_of``, else the latest transaction date, else None.

        For a table partitioned by month, the latest partition is checked first.
        """

        def get_max_date(df: DataFrame) -> date | None:
            return df.agg(F.max("trnx_date")).first()[0]

        if self.assume.as_of:
            return self.assume.as_of
        month = get_latest_month_partition(self.spark, self.source, TRANSACTIONS)
        return (
            month and get_max_date(self.transactions.filter(col(MONTH) == month))
        ) or get_max_date(self.transactions)

    @property
    def as_of(self) -> Column:
        """The reporting date as a literal, so that date filters are pushed down to the Parquet scan."""
        return lit(self.last_day).cast("date")

    @cached_property
    def owners(self) -> DataFrame:
        """The ``account_id`` to ``customer_id`` mapping for accounts with a matching customer record."""
        accounts = self.accounts.select("account_id", "customer_id")
        customer_ids = self.customers.select("customer_id")
        return lookup_join(
            accounts, customer_ids, "customer_id", "left_semi", spread_by="account_id"
        )

    def is_open(self) -> Column:
        """Return a predicate for accounts still open on the reporting date."""
        return col("account_end_date").isNull() | (col("account_end_date") > self.as_of)

    def is_eligible(self) -> Column:
        """Return a predicate for rows whose ``category`` is eligible for the offer."""
        return col("category").isin(*self.assume.categories)

    def history(self) -> DataFrame:
        """Return all approved transactions with a non-null date."""
        return filter_approved(self.transactions).filter(col("trnx_date").isNotNull())

    def trailing(self) -> DataFrame:
        """Return the approved transactions in the trailing window."""
        return filter_trailing_window(self.transactions, self.as_of, self.assume.months)

    def categorized(self, df: DataFrame) -> DataFrame:
        return categorize_spend(df, self.merchants)

    def eligible(self, df: DataFrame) -> DataFrame:
        """Add ``category`` and filter to the rows eligible for the offer."""
        return self.categorized(df).filter(self.is_eligible())

    def with_owner(self, df: DataFrame) -> DataFrame:
        """Add ``customer_id`` to transaction-level rows, dropping those without a known customer."""
        return lookup_join(df, self.owners, "account_id", "inner", spread_by="id")

    def per_customer(
        self,
        df: DataFrame,
        group_cols: Sequence[str] = (),
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Aggregate approved transactions by known customer and ``group_cols``.

        Returns ``transactions``, ``spend`` and ``last_date``, plus the named ``sums`` and ``maxima``.
        Rows are pre-aggregated by account before the join to avoid skew: even a high-volume
        account contributes only one row per group.
        """
        sums = {"transactions": lit(1), "spend": col("amount"), **(sums or {})}
        maxima = {"last_date": col("trnx_date"), **(maxima or {})}
        account_totals = df.groupBy("account_id", *group_cols).agg(
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
            *(F.max(expr).alias(name) for name, expr in maxima.items()),
        )
        dtypes = dict(account_totals.dtypes)
        return (
            account_totals.join(self.owners, "account_id")
            .groupBy("customer_id", *group_cols)
            .agg(
                *(F.sum(name).cast(dtypes[name]).alias(name) for name in sums),
                *(F.max(name).alias(name) for name in maxima),
            )
        )
