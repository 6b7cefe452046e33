"""Incremental loads from the feed: transaction upserts and the monthly summary refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardfolio.functions.dates import truncate_to_month
from cardfolio.functions.feed import message_order
from cardfolio.functions.money import total
from cardfolio.model import DUPLICATE, FEED, TRANSACTIONS
from cardfolio.operators.dedup import first_per_new_key, last_per_key
from cardfolio.operators.joins import anti_join, lookup_join
from cardfolio.operators.ranking import assign_ids
from cardfolio.plans.portfolio import filter_approved
from cardfolio.sources.arrivals import HighWaterMarks
from cardfolio.sources.keyed_table import KeyedTable
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source, read_table
from cardfolio.sources.warehouse import Warehouse, create_working_copy

_UPDATABLE_COLUMNS = ("status", "trnx_amt", "trx_timestamp")

_SUMMARY_SCHEMA = "trnx_month date, product_code bigint, transactions bigint, spend decimal(20,2), added bigint"
_MESSAGE_SCHEMA = "trnx_id string, product_code bigint, trnx_amt decimal(10,2), trnx_date date, status string"


def _find_updates(existing: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Return the ``id`` and ``new_*`` values for each existing row that has a strictly newer feed message."""
    incoming = latest_messages.selectExpr(
        "trnx_id", *(f"{name} AS new_{name}" for name in _UPDATABLE_COLUMNS)
    )
    updatable = existing.filter(
        col("trnx_id").isNotNull() & ~col("status").eqNullSafe(DUPLICATE)
    )
    return (
        lookup_join(
            updatable.select("id", "trnx_id", "trx_timestamp"),
            incoming,
            "trnx_id",
            "inner",
            spread_by="id",
        )
        .filter(
            "coalesce(new_trx_timestamp > trx_timestamp, new_trx_timestamp IS NOT NULL)"
        )
        .drop("trnx_id", "trx_timestamp")
    )


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert a feed into the fact table; return the ``id`` and ``action`` of each row ``updated`` or ``inserted``.

    Change detection reads only a few columns. Updates mostly affect recent ids, so full rows
    are read only from the lowest updated id onward.
    """
    existing = warehouse.read(TRANSACTIONS)
    latest_messages = materialize(
        last_per_key(
            feed.filter(col("trnx_id").isNotNull()), "trnx_id", message_order()
        )
    )
    updates = materialize(_find_updates(existing, latest_messages))
    recent = existing.filter(col("id") >= updates.agg(F.min("id")).first()[0])
    new_values = {name: col(f"new_{name}") for name in _UPDATABLE_COLUMNS}
    updated = materialize(recent.join(updates, "id").withColumns(new_values))
    inserted = materialize(
        assign_ids(
            materialize(anti_join(latest_messages, existing, "trnx_id")),
            "feed_seq",
            existing,
        )
    )

    warehouse.replace_transactions(updated)
    warehouse.append_rows(TRANSACTIONS, inserted)
    return updated.selectExpr("id", "'updated' AS action").union(
        inserted.selectExpr("id", "'inserted'")
    )


def merge_transaction_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the fact table, so that chargebacks and corrected amounts replace stored values.

    A transaction's latest message updates its existing rows if it is strictly newer; rows flagged as
    duplicates are never updated. Unmatched transactions are inserted. Each run merges into the table
    that earlier runs wrote to ``output``, and ``action`` records what this run did with each row.
    """
    warehouse = create_working_copy(spark, source, output, TRANSACTIONS)
    actions = merge_feed(warehouse, read_table(spark, source, FEED))
    merged = warehouse.read(TRANSACTIONS).select("id", "trnx_id", *_UPDATABLE_COLUMNS)
    return merged.join(actions, "id", "left").fillna({"action": "kept"})


def _summarize(transactions: DataFrame, sign: int, from_feed: bool) -> DataFrame:
    return (
        filter_approved(transactions)
        .filter(col("trnx_date").isNotNull())
        .groupBy(truncate_to_month("trnx_date").alias("trnx_month"), "product_code")
        .agg(
            (sign * count("*")).alias("transactions"),
            total(sign * col("amount")).alias("spend"),
        )
        .withColumn("added", col("transactions") * int(from_feed))
    )


def _upsert_summary(summary: KeyedTable, deltas: DataFrame, version: int) -> None:
    deltas = materialize(deltas)
    totals = (
        summary.find(deltas, before=version)
        .unionByName(deltas)
        .groupBy("trnx_month", "product_code")
        .agg(*(F.sum(name).alias(name) for name in ("transactions", "spend", "added")))
    )
    summary.upsert(totals.withColumn("removed", col("transactions") == 0), version)


def refresh_monthly_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally refresh and return the stored summary of approved spend by month and product.

    Each run adds the fact rows appended since the last run and the feed transactions not yet in the fact
    table, and rewrites only the affected months. Once a feed transaction is loaded, its fact row supersedes
    the message. ``added`` counts the rows that come from the feed, and ``refreshed`` flags the months that
    have any. Updates to fact rows that were already summarized require a rebuild in a new ``output``.
    """
    folder = output_folder(spark, output)
    facts = read_table(spark, source, TRANSACTIONS)
    summary = KeyedTable(
        spark, f"{folder}/monthly_summary", _SUMMARY_SCHEMA, key="trnx_month"
    )
    messages = KeyedTable(
        spark, f"{folder}/summarized_messages", _MESSAGE_SCHEMA, key="trnx_id"
    )
    watermarks = HighWaterMarks(spark, f"{folder}/summarized_ids")
    feed = read_table(spark, source, FEED).filter(col("trnx_id").isNotNull())

    def refresh_version(version: int) -> None:
        new_facts = watermarks.take(facts, version)
        summarized = messages.read(before=version)
        superseded = materialize(
            summarized.join(
                new_facts.select("trnx_id").distinct(), "trnx_id", "left_semi"
            )
        )
        seen_ids = facts.select("trnx_id").union(summarized.select("trnx_id"))
        new_messages = first_per_new_key(
            feed.select("feed_seq", *summarized.columns),
            seen_ids,
            "trnx_id",
            "feed_seq",
        ).drop("feed_seq")
        message_changes = new_messages.selectExpr("*", "false AS removed").union(
            superseded.selectExpr("*", "true")
        )
        new_messages = messages.upsert(message_changes, version)
        deltas = (
            _summarize(new_facts, 1, False)
            .union(_summarize(new_messages, 1, True))
            .union(_summarize(superseded, -1, True))
        )
        _upsert_summary(summary, deltas, version)

    summary.upsert(_summarize(watermarks.take(facts, 0), 1, False), version=0)
    # Complete any interrupted version with its original batch before processing newer data.
    for version in range(summary.latest_version() + 1, watermarks.latest_version() + 2):
        refresh_version(version)
    return summary.read().withColumn(
        "refreshed", F.max("added").over(Window.partitionBy("trnx_month")) > 0
    )
