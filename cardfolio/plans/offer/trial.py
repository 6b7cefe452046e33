"""Participants, purchases and cashback settlement for the offer's randomized trial."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    last_day,
    lit,
    struct,
    when,
)

from cardfolio.functions.dates import truncate_to_month
from cardfolio.functions.money import round_money, zero_if_null, percent_of, total
from cardfolio.model import ASSIGNMENTS, CONTROL, MONTH, OFFER, TRIAL_TRANSACTIONS
from cardfolio.operators.dedup import first_per_key
from cardfolio.operators.joins import lookup_join
from cardfolio.plans.portfolio import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    Portfolio,
    filter_approved,
)
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source, read_table
from cardfolio.sources.versions import VersionedFolder

_LEDGER_SCHEMA = (
    "customer_id string, trnx_month date, transactions bigint, spend decimal(20,2), "
    "earned_to_date decimal(20,2), paid_to_date decimal(20,2), payout decimal(20,2)"
)


def get_participants(portfolio: Portfolio) -> DataFrame:
    """Return each known customer's first trial assignment, provided it has a valid arm and a launch date."""
    first_assignments = first_per_key(
        read_table(portfolio.spark, portfolio.source, ASSIGNMENTS),
        "customer_id",
        "assignment_id",
    )
    valid_assignments = first_assignments.filter(
        col("arm").isin(OFFER, CONTROL) & col("launch_date").isNotNull()
    )
    return materialize(
        valid_assignments.join(portfolio.customers, "customer_id", "left_semi")
    )


def get_trial_purchases(portfolio: Portfolio, participants: DataFrame) -> DataFrame:
    """Return each participant's approved, eligible transactions on or after their launch date, with ``customer_id``."""
    accounts = portfolio.accounts.select("account_id", "customer_id")
    launch_dates = participants.select("customer_id", "launch_date")
    launch_dates = lookup_join(
        accounts, launch_dates, "customer_id", "inner", spread_by="account_id"
    )
    transactions = portfolio.eligible(
        filter_approved(
            read_table(portfolio.spark, portfolio.source, TRIAL_TRANSACTIONS)
        )
    )
    return lookup_join(
        transactions, materialize(launch_dates), "account_id", "inner", spread_by="id"
    ).filter("trnx_date >= launch_date")


def _aggregate_monthly_spend(purchases: DataFrame) -> DataFrame:
    """Aggregate spend by customer and month, deduplicating each non-null ``trnx_id`` to its earliest row."""
    dedup_key = struct("trnx_id", when(col("trnx_id").isNull(), col("id")).alias("id"))
    keyed_purchases = purchases.select(
        dedup_key.alias("identity"), "customer_id", "trnx_date", "id", "amount"
    )
    return (
        first_per_key(keyed_purchases, "identity", struct("trnx_date", "id"))
        .groupBy("customer_id", truncate_to_month("trnx_date").alias(MONTH))
        .agg(count("*").alias("transactions"), total("amount").alias("spend"))
    )


def _with_payouts(
    monthly_spend: DataFrame, ledger: DataFrame, assume: Assumptions
) -> DataFrame:
    """Build ledger rows for new months, continuing from the ledger's cumulative spend and payouts."""
    customer_window = Window.partitionBy("customer_id").orderBy(MONTH)
    payable_to_date = coalesce("paid_to_date", greatest("earned_to_date", lit(0)))
    return (
        monthly_spend.unionByName(ledger, allowMissingColumns=True)
        .withColumn("is_new", col("payout").isNull())
        .withColumn(
            "earned_to_date",
            percent_of(F.sum("spend").over(customer_window), assume.rate_pct),
        )
        .withColumn(
            "paid_to_date", round_money(F.max(payable_to_date).over(customer_window))
        )
        .withColumn(
            "payout",
            round_money(
                col("paid_to_date")
                - zero_if_null(lag("paid_to_date").over(customer_window))
            ),
        )
        .filter("is_new")
        .select(*ledger.columns)
    )


def settle_offer_cashback(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    through: date | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Append the offer arm's monthly cashback to the payout ledger and return the full ledger.

    Each transaction is paid once, and refunds are offset against later cashback, so payouts are never negative.
    Each run atomically appends the months after the last closed month, up to and including the month of
    ``through`` (default: the latest available). Closed months are immutable.
    """
    portfolio = Portfolio(spark, source, assume)
    ledger_folder = VersionedFolder(
        spark, f"{output_folder(spark, output)}/cashback_ledger"
    )

    def read_ledger() -> DataFrame:
        return spark.read.schema(_LEDGER_SCHEMA).parquet(
            *ledger_folder.versions().values(), recursiveFileLookup=True
        )

    purchases = get_trial_purchases(
        portfolio, get_participants(portfolio).filter(col("arm") == OFFER)
    )
    if through:
        purchases = purchases.filter(col("trnx_date") <= last_day(lit(through)))
    monthly_spend = _aggregate_monthly_spend(purchases)
    if last_closed_month := read_ledger().agg(F.max(MONTH)).first()[0]:
        monthly_spend = monthly_spend.filter(col(MONTH) > last_closed_month)
    new_entries = _with_payouts(monthly_spend, read_ledger(), assume).withColumn(
        "month", col(MONTH)
    )
    ledger_folder.publish(new_entries.write.partitionBy("month").parquet)
    return read_ledger()
