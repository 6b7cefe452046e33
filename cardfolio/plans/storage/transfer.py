"""Resumable transfer of the fact table to another warehouse through staged CSV chunks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length

from cardfolio.functions.dates import truncate_to_month
from cardfolio.functions.money import zero_if_null, total
from cardfolio.model import CHUNKED_TRANSACTIONS, TRANSACTIONS, Field, Table
from cardfolio.operators.constraints import ConstraintViolation
from cardfolio.sources.csv_files import (
    CHUNK_RECORDS,
    last_chunk,
    read_chunks,
    split_csv,
)
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source, conform_to_schema, literal_rows, read_table
from cardfolio.sources.versions import VersionedFolder, checksum
from cardfolio.sources.warehouse import Warehouse

# Checkpoint tables: a row records that loading has started, or completed, for all chunks through ``batch_no``.
STARTED_CHUNKS = Table("begun_chunks", (Field("batch_no", "bigint"),), key="batch_no")
TRANSFERRED_CHUNKS = Table("transferred_chunks", STARTED_CHUNKS.fields, key="batch_no")


def stage_chunks(transactions: DataFrame, target: Warehouse, chunk_records: int) -> str:
    """Stage the chunks to load and return their path.

    Staged data with pending chunks is reused, so chunk numbers are stable across restarts. Otherwise
    the rows missing from the target are staged, with numbering continued from the last transferred chunk.
    """
    staging_dir = VersionedFolder(target.spark, f"{target.location}/staging")
    if (staged_path := staging_dir.current()) and get_pending_chunks(
        target, staged_path
    ):
        return staged_path
    missing_df = target.unstored(CHUNKED_TRANSACTIONS, transactions)
    if staged_path and (missing_df := materialize(missing_df)).isEmpty():
        return staged_path
    return staging_dir.publish(
        split_csv(
            missing_df,
            col("id"),
            chunk_records,
            _get_last_logged_chunk(target, TRANSFERRED_CHUNKS) + 1,
        )
    )


def _get_last_logged_chunk(target: Warehouse, log_table: Table) -> int:
    return target.read(log_table).agg(F.max("batch_no")).first()[0] or 0


def _log_chunk(target: Warehouse, log_table: Table, batch_no: int) -> None:
    target.append_rows(
        log_table, literal_rows(target.spark, log_table.schema, [(batch_no,)])
    )


def get_pending_chunks(target: Warehouse, staged_path: str) -> range:
    return range(
        _get_last_logged_chunk(target, TRANSFERRED_CHUNKS) + 1,
        last_chunk(target.spark, staged_path) + 1,
    )


def load_chunks(target: Warehouse, staged_path: str, chunk_numbers: range) -> None:
    """Load chunks using the declared schema, tagging each row with its chunk number.

    Only previously started chunks can already have rows in the target, so only those are
    deduplicated against it. The others are appended without a join.
    """
    read_staged = partial(read_chunks, target.spark, staged_path, TRANSACTIONS.schema)
    started_count = max(
        _get_last_logged_chunk(target, STARTED_CHUNKS) + 1 - chunk_numbers.start, 0
    )
    if interrupted_chunks := chunk_numbers[:started_count]:
        target.insert_if_absent(CHUNKED_TRANSACTIONS, read_staged(interrupted_chunks))
    if new_chunks := chunk_numbers[started_count:]:
        _log_chunk(target, STARTED_CHUNKS, new_chunks[-1])
        target.append_rows(CHUNKED_TRANSACTIONS, read_staged(new_chunks))


def verify_transfer(source_df: DataFrame, target_df: DataFrame) -> None:
    """Raise ``ConstraintViolation`` unless both tables have the same row count and checksum over all columns."""
    source_checksum, target_checksum = (
        checksum(df.select(*TRANSACTIONS.columns)) for df in (source_df, target_df)
    )
    if source_checksum != target_checksum:
        raise ConstraintViolation(
            f"Row counts or checksums differ after the transfer: {source_checksum} and {target_checksum}"
        )


def transfer(
    transactions: DataFrame,
    target: Warehouse,
    chunk_records: int = CHUNK_RECORDS,
    chunks_per_wave: int = 20_000,
) -> None:
    """Stage, load and verify a fact table. Each wave of chunks is loaded in parallel, then checkpointed.

    Later runs incrementally load new source rows. Rows updated or deleted in the source fail verification.
    """

    def attempt_transfer() -> None:
        staged_path = stage_chunks(transactions, target, chunk_records)
        pending_chunks = get_pending_chunks(target, staged_path)
        for start in range(0, len(pending_chunks), chunks_per_wave):
            chunk_numbers = pending_chunks[start : start + chunks_per_wave]
            load_chunks(target, staged_path, chunk_numbers)
            _log_chunk(target, TRANSFERRED_CHUNKS, chunk_numbers[-1])
        verify_transfer(transactions, target.read(CHUNKED_TRANSACTIONS))

    try:
        attempt_transfer()
    except ConstraintViolation:
        # Retry once: the first attempt may have resumed chunks staged before rows were added to the source.
        attempt_transfer()


def transfer_fact_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    chunk_records: int = CHUNK_RECORDS,
    rehearse_stop: bool = True,
) -> DataFrame:
    """Export, split, stage, load and verify the fact table; return the target's control totals per chunk and month.

    ``rehearse_stop`` simulates a worst-case failure, after loading one chunk but before checkpointing
    it, so that the run also verifies that a restart neither loses nor duplicates rows.
    """
    transactions = conform_to_schema(
        read_table(spark, source, TRANSACTIONS), TRANSACTIONS
    )
    target = Warehouse(spark, output)
    if rehearse_stop:
        staged_path = stage_chunks(transactions, target, chunk_records)
        if pending_chunks := get_pending_chunks(target, staged_path):
            load_chunks(target, staged_path, pending_chunks[:1])
    transfer(transactions, target, chunk_records)

    audit_df = target.read(CHUNKED_TRANSACTIONS).select(
        "id",
        "batch_no",
        "trnx_amt",
        truncate_to_month("trnx_date").alias("trnx_month"),
        col("location_zipcode").startswith("0").alias("has_leading_zero"),
        length("merchant_code_description").alias("chars"),
    )
    return audit_df.groupBy("batch_no", "trnx_month").agg(
        count("*").alias("row_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        total("trnx_amt").alias("amount"),
        count_if("has_leading_zero").alias("leading_zero_zips"),
        zero_if_null(F.sum("chars")).alias("description_chars"),
    )
