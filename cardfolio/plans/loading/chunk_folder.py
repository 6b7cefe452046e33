"""Bulk loading of numbered CSV files from a staging folder, with support for multiline records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct, when

from cardfolio.model import CHUNKED_TRANSACTIONS, TRANSACTIONS, Field, Table, text
from cardfolio.operators.constraints import audit_unique
from cardfolio.operators.joins import lookup_join
from cardfolio.sources.chunk_lines import parse_text_fields
from cardfolio.sources.csv_files import file_number
from cardfolio.sources.filesystem import escape_glob
from cardfolio.sources.large_csv import (
    read_csv_records,
    get_header_positions,
    extract_columns_by_header,
)
from cardfolio.sources.scratch import materialize, scratch_scope
from cardfolio.sources.tables import literal_rows
from cardfolio.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Checkpoint table with one row per file. It is written last, so any file listed here is fully loaded.
FINISHED_FILES = Table(
    "finished_files",
    (
        text("file"),
        *(Field(name, "bigint") for name in ("batch_no", "loaded", "rejected")),
    ),
    key="file",
)
SKIPPED_FILES = Table("skipped_files", (text("file"), text("reason")), key="file")
CHUNK_RECORDS = Table(
    "chunk_records",
    (text("file"), Field("position", "bigint"), text("record")),
    key="position",
)

# Only data types are validated here. Length and UUID format checks are left to the audits.
_TYPED_FIELDS = [Field(field.name, field.type) for field in TRANSACTIONS.fields]


def _record_skipped_files(warehouse: Warehouse, files: DataFrame, reason: str) -> None:
    if sample_paths := [row.file for row in files.take(3)]:
        log.warning(
            "Skipped files that are no chunks (%s), such as %s",
            reason,
            ", ".join(sample_paths),
        )
        warehouse.insert_if_absent(
            SKIPPED_FILES, files.withColumn("reason", lit(reason))
        )


def _with_rejection_reason(parsed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` and an ``is_stored`` flag for ids already written, e.g. by an interrupted run.

    Only duplicate or already stored ids take part in the join, and there are usually few of them.
    """
    record_location = struct("batch_no", "file", "position")
    id_occurrences = (
        parsed_df.filter("problem IS NULL")
        .select("id", "batch_no", record_location.alias("place"))
        .unionByName(existing_df.select("id", "batch_no"), allowMissingColumns=True)
    )
    duplicate_ids = materialize(audit_unique(id_occurrences, "id").select("id"))
    duplicates_by_batch = (
        lookup_join(id_occurrences, duplicate_ids, "id", "left_semi", spread_by="place")
        .groupBy("id", "batch_no")
        .agg(
            F.min("place").alias("winner"),
            count("*").alias("claims"),
            expr("every(place IS NOT NULL) AS is_new"),
        )
    )
    retained_location = min_by("winner", struct("is_new", "batch_no")).alias("winner")
    duplicates_by_id = duplicates_by_batch.groupBy("id").agg(
        retained_location,
        expr("any(NOT is_new) AS is_stored"),
        expr("sum(claims) AS claims"),
    )
    joined_df = lookup_join(
        parsed_df,
        materialize(duplicates_by_id.filter("claims > 1")),
        "id",
        spread_by=["file", "position"],
    )
    is_duplicate = col("claims").isNotNull() & ~col("winner").eqNullSafe(
        record_location
    )
    return joined_df.withColumn(
        "reason", coalesce("problem", when(is_duplicate, "repeated"))
    )


def _get_rejected_records(validated_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return rejected records with their raw text, which malformed rows retain and duplicates get by a join."""
    rejected_df = materialize(
        validated_df.filter("reason IS NOT NULL").select(
            *CHUNK_RECORDS.columns, "reason"
        )
    )
    duplicates = rejected_df.filter("record IS NULL").drop("record")
    if duplicates.isEmpty():
        return rejected_df
    duplicates_with_text = lookup_join(
        raw_df.select(*CHUNK_RECORDS.columns),
        duplicates,
        ["file", "position"],
        "inner",
        spread_by="position",
    )
    return materialize(
        rejected_df.filter("record IS NOT NULL").unionByName(duplicates_with_text)
    )


def _load_chunk_group(warehouse: Warehouse, file_group: Sequence[Row]) -> None:
    spark = warehouse.spark
    files = literal_rows(spark, "file string, batch_no bigint", file_group)
    records = read_csv_records(
        spark, [escape_glob(unquote(row.file)) for row in file_group], strict=False
    )
    headers = materialize(
        files.join(get_header_positions(records, TRANSACTIONS.columns), "file", "left")
    )
    _record_skipped_files(warehouse, headers.filter("places IS NULL"), "unknown_header")
    chunks = headers.filter("places IS NOT NULL")

    raw_df = extract_columns_by_header(records, chunks, TRANSACTIONS.columns)
    parsed_df = parse_text_fields(
        raw_df, _TYPED_FIELDS, ["batch_no", *CHUNK_RECORDS.columns]
    )
    parsed_df = materialize(
        parsed_df.withColumn("record", expr("IF(problem IS NULL, NULL, record)")),
        "zstd",
    )
    in_id_range = col("id").between(*parsed_df.agg(F.min("id"), F.max("id")).first())
    validated_df = _with_rejection_reason(
        parsed_df, warehouse.read(CHUNKED_TRANSACTIONS).filter(in_id_range)
    )
    rejected_df = _get_rejected_records(validated_df, raw_df)
    warehouse.append_rows(
        CHUNKED_TRANSACTIONS,
        validated_df.filter("reason IS NULL AND is_stored IS NOT TRUE"),
        gather=False,
    )
    warehouse.quarantine(CHUNK_RECORDS, rejected_df, TRANSACTIONS)

    count_deltas = parsed_df.selectExpr("file", "1 AS loaded", "0 AS rejected").union(
        rejected_df.selectExpr("file", "-1", "1")
    )
    counts = count_deltas.groupBy("file").agg(
        F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")
    )
    warehouse.append_rows(FINISHED_FILES, chunks.join(counts, "file", "left").fillna(0))


def load_chunk_folder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_wave: int = 5_000,
) -> DataFrame:
    """Load pending CSV files from a staging folder into a typed fact table, and return the table.

    ``source`` is the staging folder. A chunk is a file named like ``sales_7.csv`` or located in a folder like
    ``batch_no=7``, whose header lists the 18 columns in any order; other files are recorded in ``skipped_files``.
    Malformed records, and those that duplicate the id of a stored or earlier record, go to
    ``quarantined_chunk_records``. Files are loaded in parallel in groups of ``files_per_wave``, and each
    group is checkpointed in ``finished_files`` on completion.
    """
    warehouse = Warehouse(spark, output)
    staged_files = spark.read.format("binaryFile").load(
        source, recursiveFileLookup=True
    )
    files = staged_files.select(
        col("_metadata.file_path").alias("file"),
        file_number("batch_no").alias("batch_no"),
    )
    pending_files = materialize(warehouse.unstored(FINISHED_FILES, files))
    _record_skipped_files(
        warehouse, pending_files.filter("batch_no IS NULL"), "not_numbered"
    )
    for file_group in batched(
        pending_files.dropna().sort("batch_no", "file").collect(), files_per_wave
    ):
        with scratch_scope():
            _load_chunk_group(warehouse, file_group)
    return warehouse.read(CHUNKED_TRANSACTIONS).select(
        "id", "batch_no", *TRANSACTIONS.columns[1:]
    )
