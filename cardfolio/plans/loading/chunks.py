"""Bulk loading of incoming CSV chunk files, tracking the outcome of every record."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    to_csv,
    when,
)

from cardfolio.functions.money import total
from cardfolio.model import CHUNK_LINES, TRANSACTIONS, Field, Table
from cardfolio.operators.constraints import with_violation_reason
from cardfolio.operators.dedup import first_per_key
from cardfolio.operators.joins import anti_join, lookup_join
from cardfolio.sources.chunk_lines import select_valid_records, is_record, parse_records
from cardfolio.sources.scratch import materialize, output_folder, scratch_scope
from cardfolio.sources.tables import Source, read_table
from cardfolio.sources.versions import VersionedFolder
from cardfolio.sources.warehouse import Warehouse

_OUTCOMES = ("malformed", "orphaned", "repeated", "loaded")

# Checkpoint table with one row per chunk. It is written last, so any chunk listed here is fully loaded.
FINISHED_CHUNKS = Table(
    "finished_chunks",
    (
        *(Field(name, "bigint") for name in ("batch_no", "records", *_OUTCOMES)),
        Field("loaded_amount", "decimal(20,2)"),
    ),
    key="batch_no",
)

# Every source line that an id was loaded from; the lowest line_id takes precedence. It is written first,
# so that a rerun does not treat its own rows as duplicates.
LOADED_LINES = Table(
    "loaded_lines",
    (
        *(Field(name, "bigint") for name in ("id", "line_id", "batch_no")),
        Field("trnx_amt", "decimal(10,2)"),
    ),
    key="line_id",
)

# Lines counted as loaded by a finished chunk, then superseded by a late-arriving record with a lower line_id.
DISPLACED_LINES = Table("displaced_lines", LOADED_LINES.fields, key="line_id")


def read_chunk_records(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the well-formed chunk records in the declared schema, preserving leading zeros and decimal precision.

    Lines are parsed once and written to the ``outcome=good`` partition or, with their raw text and parse
    error, to ``outcome=malformed``. Duplicate ids and unknown accounts or products are not filtered out.
    """
    is_valid = col("problem").isNull()
    classified_df = parse_records(read_table(spark, source, CHUNK_LINES)).withColumns(
        {
            "raw_line": when(~is_valid, col("raw_line")),
            "outcome": when(is_valid, "good").otherwise("malformed"),
        }
    )
    folder = VersionedFolder(spark, f"{output_folder(spark, output)}/chunk_records")
    path = folder.publish(classified_df.write.partitionBy("outcome").parquet)
    return select_valid_records(
        spark.read.schema(classified_df.schema).parquet(path).filter("outcome = 'good'")
    )


def _classify_records(
    warehouse: Warehouse, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the records with an ``outcome`` column, and the previously loaded lines in their id range."""
    in_id_range = col("id").between(*records.agg(F.min("id"), F.max("id")).first())
    existing_lines = warehouse.read(LOADED_LINES).filter(in_id_range)
    valid_lines = records.filter("problem IS NULL AND reason IS NULL").select(
        "id", "line_id"
    )
    first_lines = (
        valid_lines.union(existing_lines.select("id", "line_id"))
        .groupBy("id")
        .agg(F.min("line_id").alias("line_id"))
    )
    # Rows written outside this loader take precedence over any chunk line.
    external_df = (
        warehouse.read(TRANSACTIONS)
        .filter(in_id_range)
        .join(existing_lines, "id", "left_anti")
    )
    selected_lines = first_lines.join(external_df, "id", "left_anti").select(
        "line_id", lit(True).alias("chosen")
    )
    outcome = (
        when(col("chosen"), "loaded")
        .when(col("problem").isNotNull(), "malformed")
        .when(col("reason").isNotNull(), "orphaned")
        .otherwise("repeated")
    )
    outcome_columns = {
        "outcome": outcome,
        "raw_line": when(col("chosen").isNull(), col("raw_line")),
    }
    return (
        materialize(
            records.join(selected_lines, "line_id", "left").withColumns(outcome_columns)
        ),
        existing_lines,
    )


def _replace_superseded_lines(
    warehouse: Warehouse,
    loaded_df: DataFrame,
    existing_lines: DataFrame,
    all_lines: DataFrame,
) -> None:
    """Replace stored transactions with the records in ``loaded_df`` that have the same id and a lower ``line_id``."""
    superseded_lines = (
        existing_lines.join(loaded_df.selectExpr("id", "line_id AS winner"), "id")
        .filter("line_id > winner")
        .drop("winner")
    )
    superseded_lines = materialize(first_per_key(superseded_lines, "id", "line_id"))
    if superseded_lines.isEmpty():
        return
    # Only finished chunks need correcting; an unfinished chunk detects its duplicates when it is reprocessed.
    finished_lines = materialize(
        lookup_join(
            superseded_lines,
            warehouse.read(FINISHED_CHUNKS),
            "batch_no",
            "left_semi",
            spread_by="id",
        )
    )
    stored_csv_df = warehouse.read(TRANSACTIONS).select(
        "id", to_csv(struct("*"), {"escape": '"'}).alias("stored_line")
    )
    lines_with_text = finished_lines.join(
        all_lines.drop("batch_no"), "line_id", "left"
    ).join(stored_csv_df, "id")
    quarantine_df = lines_with_text.withColumns(
        {"raw_line": coalesce("raw_line", "stored_line"), "reason": lit("repeated")}
    )
    warehouse.quarantine(CHUNK_LINES, quarantine_df, TRANSACTIONS)
    warehouse.insert_if_absent(DISPLACED_LINES, finished_lines)
    warehouse.replace_transactions(
        materialize(loaded_df.join(superseded_lines, "id", "left_semi"))
    )


def _load_chunk_group(warehouse: Warehouse, lines: DataFrame, source: Source) -> None:
    spark = warehouse.spark
    parents = {
        table: read_table(spark, source, table) for table in TRANSACTIONS.parents
    }
    records = with_violation_reason(
        materialize(parse_records(lines)), CHUNK_LINES, TRANSACTIONS, ["id"], parents
    )
    classified_df, existing_lines = _classify_records(warehouse, records)

    is_loaded = col("outcome") == "loaded"
    loaded_df = classified_df.filter(is_loaded)
    if existing_lines.isEmpty():
        warehouse.append_rows(LOADED_LINES, loaded_df)
        warehouse.append_rows(TRANSACTIONS, loaded_df)
    else:
        warehouse.append_rows(
            LOADED_LINES, anti_join(loaded_df, existing_lines, "line_id")
        )
        _replace_superseded_lines(
            warehouse, loaded_df, existing_lines, read_table(spark, source, CHUNK_LINES)
        )
        in_id_range = col("id").between(
            *existing_lines.agg(F.min("id"), F.max("id")).first()
        )
        warehouse.append_rows(
            TRANSACTIONS,
            anti_join(
                loaded_df, warehouse.read(TRANSACTIONS).filter(in_id_range), "id"
            ),
        )
    rejection_reason = concat_ws(": ", "outcome", coalesce("problem", "reason"))
    warehouse.quarantine(
        CHUNK_LINES,
        classified_df.filter(~is_loaded).withColumn("reason", rejection_reason),
        TRANSACTIONS,
    )

    counts = (
        classified_df.select("batch_no", "outcome", "trnx_amt")
        # Include chunks with no records so that they are also marked as finished.
        .unionByName(
            lines.filter(~is_record()).select("batch_no"), allowMissingColumns=True
        )
        .groupBy("batch_no")
        .agg(
            count("outcome").alias("records"),
            *(count_if(col("outcome") == name).alias(name) for name in _OUTCOMES),
            total("trnx_amt", where=is_loaded).alias("loaded_amount"),
        )
    )
    warehouse.append_rows(FINISHED_CHUNKS, counts)


def load_csv_chunks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    chunks_per_wave: int = 5_000,
) -> DataFrame:
    """Load pending chunks into a typed fact table, and return each chunk's record counts.

    Each record is classified as ``malformed``, ``orphaned`` (unknown account or product), ``repeated``
    (its id is loaded from a lower ``line_id``) or ``loaded``. The first three are quarantined with their
    raw text. Chunks are loaded in parallel in groups of ``chunks_per_wave``, and each group is
    checkpointed on completion. Chunks may arrive out of order: a late-arriving record with a lower
    ``line_id`` replaces the stored row, and both chunks' counts reflect the change.
    """
    warehouse = Warehouse(spark, output)
    lines = read_table(spark, source, CHUNK_LINES)
    pending_chunks = warehouse.unstored(
        FINISHED_CHUNKS, lines.select("batch_no").distinct()
    )
    for chunk_group in batched(
        sorted(batch_no for (batch_no,) in pending_chunks.collect()), chunks_per_wave
    ):
        with scratch_scope():
            _load_chunk_group(
                warehouse,
                lines.filter(f"batch_no IN ({', '.join(map(str, chunk_group))})"),
                source,
            )

    corrections = warehouse.read(DISPLACED_LINES).selectExpr(
        "batch_no", "1L AS repeated", "-1L AS loaded", "-trnx_amt AS loaded_amount"
    )
    return (
        warehouse.read(FINISHED_CHUNKS)
        .unionByName(corrections, allowMissingColumns=True)
        .groupBy("batch_no")
        .agg(
            *(F.sum(name).alias(name) for name in ("records", *_OUTCOMES)),
            total("loaded_amount").alias("loaded_amount"),
        )
    )
