"""Consistency and duplicate checks on stored transactions, for errors that key constraints do not catch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lag, lit, sequence, when

from cardfolio.functions.dates import epoch_micros, timedelta_to_micros, period_start
from cardfolio.model import APPROVED, DUPLICATE
from cardfolio.operators.dedup import first_per_key
from cardfolio.operators.joins import lookup_join
from cardfolio.plans.portfolio import Portfolio
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source


def audit_transaction_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Validate transactions against their account and the merchant table, returning one row per rule violation.

    A comparison with a null value does not count as a violation.
    """
    portfolio = Portfolio(spark, source)
    accounts = portfolio.accounts.selectExpr(
        "account_id",
        "account_start_date",
        "account_end_date",
        "product_code AS account_product",
    )
    merchants = portfolio.merchants.selectExpr("merchant_code", "true AS listed")
    rules = {
        "before_opening": col("trnx_date") < col("account_start_date"),
        "after_closing": col("trnx_date") > col("account_end_date"),
        "product_mismatch": col("product_code") != col("account_product"),
        "unlisted_merchant": col("merchant_code").isNotNull() & col("listed").isNull(),
    }
    violated_rule = explode(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    joined_df = lookup_join(
        portfolio.transactions, accounts, "account_id", spread_by="id"
    )
    return (
        lookup_join(joined_df, merchants, "merchant_code", spread_by="id")
        .select("id", violated_rule.alias("rule_name"), "account_id")
        .filter(col("rule_name").isNotNull())
    )


def audit_duplicate_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Check duplicate status flags against actual ``trnx_id`` duplicates.

    The original of a ``trnx_id`` is its unflagged row with the lowest id. A flagged row is a
    ``flagged_copy`` if it has an original and ``flagged_alone`` otherwise. An ``unflagged_copy``
    is a duplicate without the flag, which inflates spend.
    """
    transactions = Portfolio(spark, source).transactions.select(
        "id",
        "trnx_id",
        "trnx_amt",
        col("status").eqNullSafe(DUPLICATE).alias("flagged"),
    )
    duplicate_keys = (
        transactions.filter(col("trnx_id").isNotNull())
        .groupBy("trnx_id")
        .agg(
            count("*").alias("copies"),
            F.min(when(~col("flagged"), col("id"))).alias("original_id"),
        )
        .filter("copies > 1 AND original_id IS NOT NULL")
        .drop("copies")
    )
    finding = (
        when(~col("flagged"), "unflagged_copy")
        .when(col("original_id").isNull(), "flagged_alone")
        .otherwise("flagged_copy")
    )
    return (
        lookup_join(
            transactions, materialize(duplicate_keys), "trnx_id", spread_by="id"
        )
        .filter("flagged OR id != original_id")
        .select("id", "trnx_id", "trnx_amt", "original_id", finding.alias("finding"))
    )


def find_double_charges(
    spark: SparkSession, source: Source, within_seconds: int = 300
) -> DataFrame:
    """Find approved charges repeated under a new ``trnx_id`` within ``within_seconds``.

    Charges match on account, merchant and amount. The window is also partitioned by time bucket
    to avoid skew from accounts that pay the same amount all year. Charges near the end of a bucket
    are replicated into the next one, where they serve only as predecessors for ``lag``.
    """
    max_gap = timedelta(seconds=within_seconds)
    bucket_size = max(timedelta(hours=1), 12 * max_gap)
    match_keys = ["account_id", "merchant_code", "trnx_amt"]
    charges = (
        Portfolio(spark, source)
        .transactions.filter((col("status") == APPROVED) & (col("trnx_amt") > 0))
        .dropna(subset=["trnx_id", "account_id", "merchant_code", "trx_timestamp"])
        .select(
            "trnx_id", "id", *match_keys, epoch_micros("trx_timestamp").alias("instant")
        )
    )
    event_time = col("instant")
    bucket_start = period_start(event_time, bucket_size)
    buckets = sequence(
        bucket_start,
        event_time + timedelta_to_micros(max_gap),
        lit(timedelta_to_micros(bucket_size)),
    )
    window = Window.partitionBy(*match_keys, "slice").orderBy("instant", "id")
    return (
        first_per_key(charges, "trnx_id", "id")
        .withColumn("slice", explode(buckets))
        .withColumns(
            {
                "previous_id": lag("id").over(window),
                "gap_micros": event_time - lag(event_time).over(window),
            }
        )
        .filter(
            (col("slice") == bucket_start)
            & (col("gap_micros") <= timedelta_to_micros(max_gap))
        )
        .select("id", "previous_id", "account_id", "trnx_amt", "gap_micros")
    )
