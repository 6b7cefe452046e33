"""Transaction-level extracts for further analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardfolio.operators.joins import lookup_join
from cardfolio.plans.accounts.profiles import account_profiles
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source


def enrich_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transactions of known customers, enriched with customer address and product terms.

    Terms are joined on the transaction's product code. The product's ``credit_line`` is renamed
    to ``credit_limit`` to avoid a collision with the ``credit_line`` text label on transactions.
    """
    portfolio = Portfolio(spark, source)
    fact_cols = [
        "id",
        "account_id",
        "product_code",
        "merchant_code",
        "trnx_amt",
        "trnx_date",
        "status",
        "credit_line",
    ]
    customer_cols = ["customer_id", "country", "state", "city"]
    profiles = materialize(
        account_profiles(portfolio.accounts, portfolio.customers).select(
            "account_id", *customer_cols
        )
    )
    product_terms = portfolio.products.withColumnRenamed("credit_line", "credit_limit")
    joined_df = lookup_join(
        portfolio.transactions.select(*fact_cols),
        profiles,
        "account_id",
        "inner",
        spread_by="id",
    )
    return lookup_join(joined_df, product_terms, "product_code", spread_by="id").select(
        *fact_cols,
        *customer_cols,
        "product_name",
        "credit_limit",
        "apr",
        "cashback_pct",
    )


def categorize_trailing_spend(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return the approved transactions in the trailing window with their customer and category."""
    portfolio = Portfolio(spark, source, assume)
    return portfolio.categorized(portfolio.with_owner(portfolio.trailing())).select(
        "id",
        "customer_id",
        "merchant_code",
        "trnx_date",
        portfolio.as_of.alias("as_of"),
        "amount",
        "category",
    )
