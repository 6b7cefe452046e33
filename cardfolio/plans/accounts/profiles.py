"""Accounts enriched with customer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardfolio.operators.joins import lookup_join
from cardfolio.operators.ranking import with_global_index
from cardfolio.plans.portfolio import Portfolio
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source


def account_profiles(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's country, state and city to each account, dropping accounts with no matching customer."""
    addresses = customers.select("customer_id", "country", "state", "city")
    return lookup_join(
        accounts, addresses, "customer_id", "inner", spread_by="account_id"
    )


def indexed_account_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts with the customer's city and state, indexed consecutively in ``account_id`` order."""
    portfolio = Portfolio(spark, source)
    profile_cols = ["account_number", "product_code", "city", "state"]
    profiles = materialize(
        account_profiles(portfolio.accounts, portfolio.customers).select(
            "account_id", *profile_cols
        )
    )
    return with_global_index(profiles, "account_id", "account_idx").select(
        "account_id", "account_idx", *profile_cols
    )
