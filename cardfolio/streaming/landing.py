"""Exactly-once ingestion of feed messages and chunk files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    rtrim,
    shiftleft,
)

from cardfolio.functions.feed import is_late
from cardfolio.model import CHUNK_LINES, FEED, TRANSACTIONS
from cardfolio.operators.constraints import with_violation_reason
from cardfolio.operators.dedup import first_per_key
from cardfolio.operators.joins import anti_join
from cardfolio.sources.batch_log import BatchLog
from cardfolio.sources.chunk_lines import select_valid_records, parse_records
from cardfolio.sources.csv_files import file_number
from cardfolio.sources.filesystem import create_folder
from cardfolio.sources.keyed_table import KeyedTable
from cardfolio.sources.scratch import output_folder
from cardfolio.sources.tables import Source, read_table
from cardfolio.sources.versions import VersionedFolder
from cardfolio.streaming.deliveries import drop_redelivered_messages
from cardfolio.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    build_rate_limited_reader,
    read_feed,
    run_stream,
)

LANDED = "landed"


def stream_ingest_transactions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each message once, or quarantine it with the constraint it violates, and return both sets of rows.

    Accounts and products are reloaded for every batch. ``is_late`` marks messages that
    arrived more than a day after their event time.

    Each batch is committed atomically to the ``table=landed`` and ``table=quarantined`` partitions. These
    also serve as the deduplication log, so the streaming query is stateless.
    """
    folder = f"{output_folder(spark, output)}/ingest"
    schema = f"{FEED.schema}, outcome string, is_late boolean"
    partition_exprs = {"table": f"if(outcome = '{LANDED}', outcome, 'quarantined')"}
    message_log = BatchLog(
        spark, f"{folder}/messages", schema, block="feed_seq", folders=partition_exprs
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        parent_tables = {
            table: read_table(spark, source, table) for table in TRANSACTIONS.parents
        }
        validated = with_violation_reason(
            drop_redelivered_messages(batch, message_log, version),
            FEED,
            TRANSACTIONS,
            ["trnx_id"],
            parent_tables,
        )
        outcome_columns = {
            "outcome": coalesce("reason", lit(LANDED)),
            "is_late": is_late(),
        }
        message_log.append(validated.withColumns(outcome_columns), version)

    run_stream(
        read_feed(spark, source, pace),
        folder,
        write_batch,
        pace,
        prepare=lambda batch: batch.distinct(),
    )
    return message_log.rows().select(
        "feed_seq",
        "trnx_id",
        "account_id",
        "trnx_amt",
        "trnx_date",
        "outcome",
        "is_late",
    )


def _stream_csv_lines(
    spark: SparkSession, folder: str, pace: TriggerConfig
) -> DataFrame:
    """Stream lines from files as they arrive. ``split`` holds the byte offset of each line's input split."""
    lines = build_rate_limited_reader(spark, pace).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        file_number("batch_no").alias("batch_no"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        rtrim("value", lit("\r")).alias("raw_line"),
    )


def _parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and assign a ``line_id`` that increases with file number and position.

    Ids do not overlap between splits because a split has more bytes than lines.
    """
    row_in_split = row_number().over(Window.partitionBy("file", "split").orderBy("row"))
    line_id = shiftleft("batch_no", 36) + col("split") + row_in_split
    parsed = parse_records(
        lines.withColumn("row", monotonically_increasing_id()).withColumn(
            "line_id", line_id
        )
    )
    return parsed.withColumn(
        "problem", expr("if(batch_no IS NULL, 'not_a_chunk', problem)")
    )


def _stream_table_lines(
    lines: DataFrame, folder: str, pace: TriggerConfig
) -> DataFrame:
    """Stage a table's new lines as files partitioned by chunk, preserving ``line_id``, and stream those files."""
    spark = lines.sparkSession
    create_folder(spark, folder)
    staged = spark.read.schema(CHUNK_LINES.schema).parquet(
        folder, recursiveFileLookup=True
    )
    new_lines = anti_join(lines, staged, "line_id").repartitionByRange(
        "batch_no", "line_id"
    )
    new_lines.withColumn("chunk", col("batch_no")).write.mode("append").partitionBy(
        "chunk"
    ).parquet(folder)
    return (
        build_rate_limited_reader(spark, pace)
        .schema(CHUNK_LINES.schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def stream_load_chunk_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    staging: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load chunk files into a typed table as they arrive in a folder, and return the table.

    ``staging`` is the folder that receives numbered CSV files; if omitted, the source's ``chunk_lines``
    are staged. The earliest valid line is kept for each id, even if that line's file arrives last.
    Malformed lines and lines from unnumbered files are quarantined with their raw text.
    Each line is treated as one record; use ``load_chunk_folder`` for multiline records.
    """
    folder = f"{output_folder(spark, output)}/chunk_load"
    schema = f"line_id bigint, batch_no bigint, {TRANSACTIONS.schema}"
    table = KeyedTable(
        spark, f"{folder}/transactions", schema, key="id", block="id div 1024"
    )
    quarantine = VersionedFolder(spark, f"{folder}/malformed")

    def write_batch(parsed: DataFrame, version: int) -> None:
        quarantine.store(
            parsed.filter("problem IS NOT NULL").select(
                *CHUNK_LINES.columns, "problem"
            ),
            version,
        )
        valid_records = select_valid_records(parsed)
        existing = table.find(valid_records, before=version).selectExpr(
            "id", "line_id AS stored_line"
        )
        candidates = first_per_key(valid_records, "id", "line_id").join(
            existing, "id", "left"
        )
        table.upsert(
            candidates.filter("stored_line IS NULL OR line_id < stored_line"), version
        )

    if staging:
        lines = _stream_csv_lines(spark, staging, pace)
        parse = _parse_csv_lines
    else:
        lines = _stream_table_lines(
            read_table(spark, source, CHUNK_LINES), f"{folder}/staging", pace
        )
        parse = parse_records
    run_stream(lines, folder, write_batch, pace, prepare=parse)
    return table.read().select(
        "id",
        "batch_no",
        "account_id",
        "trnx_amt",
        "trnx_date",
        "location_zipcode",
        "status",
    )
