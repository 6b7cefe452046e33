"""Lifetime totals per customer, combining the transactions fact table with the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, struct, when

from cardfolio.operators.dedup import first_per_key
from cardfolio.operators.joins import lookup_join
from cardfolio.plans.portfolio import Portfolio, filter_approved
from cardfolio.sources.arrivals import HighWaterMarks
from cardfolio.sources.filesystem import create_folder
from cardfolio.sources.keyed_table import KeyedTable
from cardfolio.sources.scratch import materialize, output_folder, scratch_scope
from cardfolio.sources.tables import Source, literal_rows
from cardfolio.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed,
    run_stream,
)

_MESSAGE_SCHEMA = "trnx_id string, feed_seq bigint, account_id string, trnx_date date, amount decimal(10,2)"

# The record counted for each transaction. A null feed_seq marks a fact row, which takes precedence over any message.
_CONTRIBUTIONS_SCHEMA = "trnx_id string, feed_seq bigint, customer_id string, trnx_date date, amount decimal(10,2)"

# Purchases are counted per day so that last_date can be recomputed when one is retracted.
_CUSTOMERS_SCHEMA = (
    "customer_id string, last_date date, frequency bigint, monetary decimal(20,2), streamed bigint, "
    "days array<struct<day: date, frequency: bigint>>"
)
_SUM_COLUMNS = ("frequency", "monetary", "streamed")


def _changes(contributions: DataFrame, sign: int) -> DataFrame:
    return contributions.filter("feed_seq IS NOT NULL").selectExpr(
        "customer_id",
        "trnx_date AS day",
        f"{sign}L AS frequency",
        f"{sign} * amount AS monetary",
        f"{sign}L AS streamed",
    )


def _upsert_contributions(
    contributions: KeyedTable, candidates: DataFrame, version: int
) -> DataFrame:
    """Upsert candidates that are new or take precedence over the existing row, and return the deltas to the totals."""
    deduplicated = materialize(first_per_key(candidates, "trnx_id", struct("feed_seq")))
    existing = materialize(contributions.find(deduplicated, before=version))
    joined = deduplicated.join(
        existing.selectExpr("trnx_id", "struct(feed_seq) AS held"), "trnx_id", "left"
    )
    upserted = contributions.upsert(
        joined.filter("held IS NULL OR struct(feed_seq) < held"), version
    )
    return _changes(upserted, 1).union(
        _changes(existing.join(upserted, "trnx_id", "left_semi"), -1)
    )


def _upsert_customer_totals(
    customers: KeyedTable, deltas: DataFrame, version: int
) -> None:
    sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    deltas = materialize(deltas.groupBy("customer_id", "day").agg(*sum_exprs))
    existing = customers.find(deltas, before=version).select(
        "*", posexplode("days").alias("nth", "on")
    )
    prior_totals = existing.selectExpr(
        "customer_id", "`on`.*", "if(nth = 0, monetary, 0)", "if(nth = 0, streamed, 0)"
    )
    purchases = when(col("frequency") > 0, struct("day", "frequency"))
    totals = (
        deltas.union(prior_totals)
        .groupBy("customer_id", "day")
        .agg(*sum_exprs)
        .groupBy("customer_id")
        .agg(
            F.max(purchases["day"]).alias("last_date"),
            collect_list(purchases).alias("days"),
            *sum_exprs,
        )
    )
    customers.upsert(totals.withColumn("removed", col("frequency") == 0), version)


def stream_customer_rfm(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of each customer's last purchase date, lifetime frequency and lifetime spend.

    The table is bootstrapped from the fact table and picks up rows appended to it later. Until a transaction
    reaches the fact table, its approved message with the lowest ``feed_seq`` is counted instead. Corrections and
    chargebacks have no effect. Each batch reads and rewrites only the transactions and customers it affects.
    """
    folder = f"{output_folder(spark, output)}/customer_rfm"
    high_water_marks = HighWaterMarks(spark, f"{folder}/counted_ids")
    contributions = KeyedTable(
        spark, f"{folder}/origins", _CONTRIBUTIONS_SCHEMA, key="trnx_id"
    )
    customers = KeyedTable(
        spark, f"{folder}/customers", _CUSTOMERS_SCHEMA, key="customer_id"
    )

    def write_batch(messages: DataFrame, version: int) -> None:
        portfolio = Portfolio(spark, source)
        new_facts = high_water_marks.take(portfolio.transactions, version)
        enriched = lookup_join(
            messages, portfolio.owners, "account_id", "inner", spread_by="feed_seq"
        ).drop("account_id")
        candidates = enriched.unionByName(
            new_facts.select("trnx_id").dropna(), allowMissingColumns=True
        )
        fact_totals = portfolio.per_customer(
            filter_approved(new_facts).dropna(subset="trnx_date")
        )
        fact_deltas = fact_totals.selectExpr(
            "customer_id", "last_date", "transactions", "spend", "0L"
        )
        _upsert_customer_totals(
            customers,
            _upsert_contributions(contributions, candidates, version).union(
                fact_deltas
            ),
            version,
        )

    if customers.latest_version() < 0:
        with scratch_scope():
            write_batch(literal_rows(spark, _MESSAGE_SCHEMA, []), version=0)

    # Spark only starts a batch on new input, so write an empty message to trigger one when fact rows are pending.
    trigger_folder = f"{folder}/reminders"
    create_folder(spark, trigger_folder)
    if high_water_marks.waiting(Portfolio(spark, source).transactions):
        literal_rows(spark, _MESSAGE_SCHEMA, [()]).write.mode("append").parquet(
            trigger_folder
        )

    feed = filter_approved(read_feed(spark, source, pace)).select(
        "trnx_id", "feed_seq", "account_id", "trnx_date", "amount"
    )
    purchases = feed.dropna().union(
        spark.readStream.schema(_MESSAGE_SCHEMA).parquet(trigger_folder)
    )
    run_stream(
        purchases, folder, write_batch, pace, prepare=lambda batch: batch.distinct()
    )
    return customers.read().drop("days")
