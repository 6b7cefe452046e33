"""Running cost of the cashback offer, where a later message can supersede one that was already counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, max_by, struct, when

from cardfolio.functions.feed import message_order
from cardfolio.functions.money import zero_if_null, percent_of, total
from cardfolio.model import APPROVED, CHARGEBACK
from cardfolio.operators.joins import lookup_join
from cardfolio.plans.portfolio import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    Portfolio,
    categorize_spend,
)
from cardfolio.sources.batch_log import BatchLog
from cardfolio.sources.keyed_table import KeyedTable
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source
from cardfolio.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed,
    run_stream,
)

_DAILY_KEY_COLUMNS = ["trnx_date", "category"]
_DAILY_TOTALS_SCHEMA = (
    "trnx_date date, category string, transactions bigint, spend decimal(20,2), charged_back decimal(20,2), "
    "cashback_cost decimal(20,2), messages bigint"
)

# A journal entry's sign is 1 when a message is added to the totals and -1 when it is retracted.
_JOURNAL_ENTRY_SCHEMA = "trnx_id string, trnx_date date, category string, status string, trnx_amt decimal(10,2), sign int"


def _net_journal_entries(entries: DataFrame) -> DataFrame:
    """Net journal entries against their reversals and drop those that sum to zero."""
    return (
        entries.groupBy(entries.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _aggregate_daily_changes(entries: DataFrame) -> DataFrame:
    sign, status = col("sign"), col("status")
    return entries.groupBy(*_DAILY_KEY_COLUMNS).agg(
        zero_if_null(F.sum(when(status == APPROVED, sign))).alias("transactions"),
        total(sign * col("trnx_amt"), where=status == APPROVED).alias("spend"),
        total(sign * col("trnx_amt"), where=status == CHARGEBACK).alias("charged_back"),
        F.sum(sign).alias("messages"),
    )


def stream_daily_offer_cost(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of eligible spend and cashback cost per day and category.

    Only the latest message for each transaction is counted. When a correction or chargeback supersedes
    it, its contribution is retracted, and daily rows with no remaining messages are deleted.
    """
    folder = f"{output_folder(spark, output)}/daily_offer_cost"
    journal = BatchLog(
        spark, f"{folder}/counted", _JOURNAL_ENTRY_SCHEMA, block="unix_date(trnx_date)"
    )
    daily_totals = KeyedTable(
        spark,
        f"{folder}/days",
        _DAILY_TOTALS_SCHEMA,
        key=_DAILY_KEY_COLUMNS,
        block=journal.block,
    )

    def write_batch(updates: DataFrame, version: int) -> None:
        portfolio = Portfolio(spark, source, assume)
        eligible = categorize_spend(updates, portfolio.merchants, "trnx_id").filter(
            portfolio.is_eligible()
        )
        accounts = portfolio.accounts.select("account_id")
        additions = lookup_join(
            eligible.dropna(subset="trnx_date"),
            accounts,
            "account_id",
            "left_semi",
            spread_by="trnx_id",
        )

        # The state tracks every date seen for a transaction, so the journal read is pruned to those days.
        prior_entries = journal.rows(
            version,
            journal.blocks_of(updates.select(explode("dates").alias("trnx_date"))),
        )
        reversals = prior_entries.join(updates, "trnx_id", "left_semi").withColumn(
            "sign", -col("sign")
        )
        entries = _net_journal_entries(
            additions.withColumn("sign", lit(1))
            .select(*prior_entries.columns)
            .unionByName(reversals)
        )

        deltas = materialize(_aggregate_daily_changes(journal.append(entries, version)))
        totals = (
            deltas.unionByName(
                daily_totals.find(deltas, before=version).drop("cashback_cost")
            )
            .groupBy(*_DAILY_KEY_COLUMNS)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in deltas.drop(*_DAILY_KEY_COLUMNS).columns
                )
            )
        )
        derived_columns = {
            "cashback_cost": percent_of("spend", assume.rate_pct),
            "removed": col("messages") == 0,
        }
        daily_totals.upsert(totals.withColumns(derived_columns), version)

    # Duplicate messages cannot change the result of max_by, so no deduplication state is needed.
    message = struct("account_id", "merchant_code", "trnx_date", "status", "trnx_amt")
    latest_messages = (
        read_feed(spark, source, pace)
        .filter(col("trnx_id").isNotNull())
        .groupBy("trnx_id")
        .agg(
            max_by(message, message_order()).alias("current"),
            collect_set("trnx_date").alias("dates"),
        )
        .select("trnx_id", "current.*", "dates")
    )
    run_stream(latest_messages, folder, write_batch, pace, mode="update")
    return daily_totals.read().drop("messages")
