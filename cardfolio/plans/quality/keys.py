"""Key uniqueness and referential integrity audits for stored tables and incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from cardfolio.model import (
    ACCOUNTS,
    CUSTOMERS,
    FEED,
    PRODUCT_BATCH,
    PRODUCTS,
    SIGNUPS,
    TRANSACTIONS,
)
from cardfolio.operators.constraints import (
    audit_foreign_key,
    audit_primary_key,
    format_violations,
)
from cardfolio.operators.joins import union_all
from cardfolio.sources.tables import Source, read_table

_KEYS = (
    (PRODUCTS, "product_code"),
    (CUSTOMERS, "customer_id"),
    (ACCOUNTS, "account_id"),
    (TRANSACTIONS, "id"),
    (TRANSACTIONS, "trnx_id"),
    (PRODUCT_BATCH, "product_code"),
    (SIGNUPS, "account_id"),
    (FEED, "trnx_id"),
)

_FOREIGN_KEY_RELATIONS = (
    (ACCOUNTS, CUSTOMERS),
    (ACCOUNTS, PRODUCTS),
    (TRANSACTIONS, ACCOUNTS),
    (TRANSACTIONS, PRODUCTS),
    (SIGNUPS, PRODUCTS),
    (FEED, ACCOUNTS),
    (FEED, PRODUCTS),
)


def audit_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's null or duplicate key values with their row counts. Valid keys produce no rows."""
    return union_all(
        format_violations(
            audit_primary_key(read_table(spark, source, table), key_col),
            table,
            key_col,
            "key_value",
        )
        for table, key_col in _KEYS
    )


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer, account and product foreign keys with no match in the stored parent table."""
    violations = []
    for child, parent in _FOREIGN_KEY_RELATIONS:
        orphans = audit_foreign_key(
            read_table(spark, source, child),
            read_table(spark, source, parent),
            parent.key,
        )
        violations.append(
            format_violations(orphans, child, parent.key, "missing_value")
        )
    return union_all(violations)


def audit_unique_account_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the account numbers that would be duplicated if the signups were loaded as is."""
    stored_df = read_table(spark, source, ACCOUNTS).select(
        "account_number", "account_id"
    )
    incoming_df = (
        read_table(spark, source, SIGNUPS)
        .select("account_number", "account_id", "signup_seq")
        .distinct()
    )
    return (
        stored_df.unionByName(incoming_df, allowMissingColumns=True)
        .filter(col("account_number").isNotNull())
        .groupBy("account_number")
        .agg(
            count_if(col("signup_seq").isNull()).alias("stored_rows"),
            count("signup_seq").alias("incoming_rows"),
            count_distinct("account_id").alias("accounts"),
            F.min("signup_seq").alias("first_signup_seq"),
        )
        .filter("stored_rows + incoming_rows > 1")
    )
