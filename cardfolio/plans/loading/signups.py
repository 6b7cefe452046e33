"""Onboarding: each signup is either accepted for both the customer and account tables, or rejected for both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cardfolio.model import ACCOUNTS, CUSTOMERS, PRODUCTS, SIGNUPS, Table, text
from cardfolio.operators.constraints import with_violation_reason
from cardfolio.operators.dedup import first_occurrences_of_new_values
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source, read_table
from cardfolio.sources.warehouse import Warehouse, row_digest, create_working_copy

LOADED = "loaded"

# Tracks accepted signups so that a rerun does not quarantine them because their accounts already exist.
ACCEPTED_SIGNUPS = Table("accepted_signups", (text("row_digest"),), key="row_digest")


def validate_signups(
    signups: DataFrame, customers: DataFrame, accounts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct signups with their ``outcome`` and a ``new_customer`` flag for those that create a customer."""

    def flag_first_new_value(
        df: DataFrame,
        candidates: DataFrame,
        existing_df: DataFrame,
        column: str,
        flag_column: str,
    ) -> DataFrame:
        # Join back on the unique sequence number to avoid skew from heavily duplicated ids.
        first_occurrences = first_occurrences_of_new_values(
            candidates, existing_df, column, "signup_seq"
        ).withColumn(flag_column, lit(True))
        return df.join(first_occurrences, "signup_seq", "left").fillna(
            {flag_column: False}
        )

    key_columns = ["customer_id", "account_id"]
    validated_df = materialize(
        with_violation_reason(
            signups.distinct(), SIGNUPS, SIGNUPS, key_columns, {PRODUCTS: products}
        )
    )
    valid_df = validated_df.filter(col("reason").isNull())
    flagged_df = flag_first_new_value(
        validated_df, valid_df, accounts, "account_id", "new_account"
    )
    flagged_df = flag_first_new_value(
        flagged_df, valid_df, accounts, "account_number", "new_number"
    )
    outcome = (
        when(col("reason").isNotNull(), col("reason"))
        .when(~col("new_account"), "account_exists")
        .when(col("account_number").isNotNull() & ~col("new_number"), "number_taken")
        .otherwise(LOADED)
    )
    classified_df = materialize(
        flagged_df.select(*SIGNUPS.columns, outcome.alias("outcome"))
    )
    return flag_first_new_value(
        classified_df,
        classified_df.filter(col("outcome") == LOADED),
        customers,
        "customer_id",
        "new_customer",
    )


def load_signups(
    warehouse: Warehouse, signups: DataFrame, products: DataFrame
) -> DataFrame:
    """Write accepted signups (customers first), quarantine rejected ones, and return all with their outcomes.

    Outcomes depend only on the accounts table, which is written last, so rerunning an interrupted
    load produces the same outcomes and inserts only the missing rows.
    """
    validated_df = validate_signups(
        signups, warehouse.read(CUSTOMERS), warehouse.read(ACCOUNTS), products
    )
    hashed_df = validated_df.withColumn("row_digest", row_digest(*SIGNUPS.columns))
    accepted_df = hashed_df.filter(col("outcome") == LOADED)
    rejected_df = warehouse.unstored(
        ACCEPTED_SIGNUPS, hashed_df.filter(col("outcome") != LOADED)
    )

    warehouse.quarantine(SIGNUPS, rejected_df, ACCOUNTS, reason="outcome")
    warehouse.insert_if_absent(ACCEPTED_SIGNUPS, accepted_df)
    warehouse.append_rows(CUSTOMERS, accepted_df.filter("new_customer"))
    warehouse.append_rows(ACCOUNTS, accepted_df)
    return validated_df


def onboard_signups(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load a batch of signups into the customer and account tables, and return each signup's outcome.

    A customer is never inserted without an account, and existing rows are never updated.
    """
    warehouse = create_working_copy(spark, source, output, CUSTOMERS, ACCOUNTS)
    validated_df = load_signups(
        warehouse,
        read_table(spark, source, SIGNUPS),
        read_table(spark, source, PRODUCTS),
    )
    return validated_df.select(
        "signup_seq", "customer_id", "account_id", "outcome", "new_customer"
    )
