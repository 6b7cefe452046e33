"""CSV exports of the fact table for downstream systems. Each job returns data read back from its output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit, nullif

from cardfolio.model import CHUNK_LINES, TRANSACTIONS
from cardfolio.operators.ranking import with_block_aligned_index
from cardfolio.sources.chunk_lines import HEADER, is_record
from cardfolio.sources.csv_files import (
    CHUNK_RECORDS,
    chunk_number,
    publish_chunks,
    export_csv,
    file_number,
    read_chunks,
    read_csv,
    read_large_csv,
    split_csv,
    split_text,
    text_schema,
    with_file_position,
)
from cardfolio.sources.large_csv import read_csv_records
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source, conform_to_schema, read_table


def _export(spark: SparkSession, source: Source, output_dir: str) -> str:
    return export_csv(
        conform_to_schema(read_table(spark, source, TRANSACTIONS), TRANSACTIONS),
        f"{output_dir}/export",
    )


def export_transactions_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the full fact table to ``<output>/export`` as CSV with a header, overwriting any previous export.

    The export is lossless: it preserves leading zeros, surrounding whitespace, line breaks,
    microseconds and the distinction between nulls and empty strings.
    """
    return read_csv(
        spark, _export(spark, source, output_folder(spark, output)), TRANSACTIONS.schema
    )


def split_export_into_chunks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    export: str | None = None,
    chunk_records: int = CHUNK_RECORDS,
) -> DataFrame:
    """Split a CSV export into numbered files of ``chunk_records`` records in id order, for bulk loading.

    ``export`` is the path of an existing export, which may be a single large file with a different column order.
    If omitted, the fact table is exported first. Fields are read as strings to preserve values such as the zip
    code ``01001`` or the fee ``12.00``. Existing files in ``<output>/chunks`` are overwritten.
    """
    output_dir = output_folder(spark, output)
    schema = text_schema(TRANSACTIONS)
    if export:
        records = read_large_csv(spark, export, schema)
    else:
        records = materialize(
            read_csv(spark, _export(spark, source, output_dir), schema)
        )
    chunks_path = publish_chunks(
        spark,
        f"{output_dir}/chunks",
        split_csv(records, col("id").cast("bigint"), chunk_records),
    )
    format_sensitive_cols = [
        "credit_card_number",
        "location_zipcode",
        "merchant_code_description",
        "fees",
    ]
    return with_file_position(
        read_chunks(spark, chunks_path, schema), "row_in_chunk"
    ).select(
        col("id").cast("bigint").alias("id"),
        "batch_no",
        "row_in_chunk",
        *(nullif(name, lit("")).alias(name) for name in format_sensitive_cols),
    )


def split_csv_in_file_order(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    chunk_records: int = CHUNK_RECORDS,
) -> DataFrame:
    """Split a CSV file into numbered files, preserving record order; return each record's text and position.

    ``source`` is the path of a file with a header. No schema or key is required: records are copied verbatim and
    each chunk repeats the original header. Existing files in ``<output>/chunks`` are overwritten.
    """
    batch_no = chunk_number("position", chunk_records)
    records = read_csv_records(spark, source)
    headers = records.filter("position = 0").take(2)
    if len(headers) != 1:
        raise ValueError(f"{source} is not one headed file.")
    chunked_df = (
        records.filter("position > 0")
        .withColumn("batch_no", batch_no)
        .repartition("batch_no")
    )
    writer = split_text(chunked_df, headers[0].record, "batch_no", chunk_records)
    chunks_path = publish_chunks(
        spark, f"{output_folder(spark, output)}/chunks", writer
    )

    batch_no_expr = "bigint(regexp_extract(file, '=([0-9]+)/[^/]*$', 1)) AS batch_no"
    return (
        read_csv_records(spark, chunks_path)
        .filter("position > 0")
        .selectExpr(batch_no_expr, "position AS row_in_chunk", "record")
    )


def resplit_chunk_files(
    spark: SparkSession, source: Source, output: str | None = None, factor: int = 4
) -> DataFrame:
    """Split incoming chunk files into about ``factor`` times as many evenly sized files.

    Line order and content are preserved. Lines are not parsed, so malformed ones are passed through too.
    """
    lines = read_table(spark, source, CHUNK_LINES)
    record_count, file_count = lines.agg(
        count_if(is_record()), count_distinct("batch_no")
    ).first()
    chunk_size = -(-record_count // (factor * file_count)) if record_count else 1

    indexed_df = with_block_aligned_index(
        lines.filter(is_record()), "line_id", "position", chunk_size
    )
    chunked_df = indexed_df.withColumns(
        {"chunk_no": chunk_number("position", chunk_size), "record": col("raw_line")}
    )
    writer = split_text(chunked_df, HEADER, "chunk_no", chunk_size)
    chunks_path = publish_chunks(
        spark, f"{output_folder(spark, output)}/resplit_chunks", writer
    )

    output_df = (
        spark.read.schema("value string")
        .text(chunks_path, lineSep="\n")
        .withColumn("chunk_no", file_number("chunk_no"))
    )
    return with_file_position(
        output_df.filter(col("value") != HEADER), "row_in_chunk"
    ).select("chunk_no", "row_in_chunk", col("value").alias("raw_line"))
