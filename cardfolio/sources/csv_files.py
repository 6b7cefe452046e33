"""Lossless reading and writing of CSV files with headers, as full exports or numbered chunks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    row_number,
    struct,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from cardfolio.model import Table
from cardfolio.operators.ranking import with_block_aligned_index
from cardfolio.sources.filesystem import matching_paths
from cardfolio.sources.large_csv import (
    read_csv_records,
    get_header_positions,
    extract_columns_by_header,
)
from cardfolio.sources.scratch import materialize
from cardfolio.sources.versions import publish_output

# Records per file for bulk loading.
CHUNK_RECORDS = 275_039

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_PARSE_OPTIONS = {
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop when it appears next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    # An unquoted empty field is always null. A sentinel that matches no field preserves "" as an empty string.
    "nullValue": uuid.uuid4().hex,
}


def text_schema(table: Table) -> str:
    """Return an all-string schema for the table, so field values pass through unchanged."""
    return ", ".join(f"{name} string" for name in table.columns)


def _csv_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    return spark.read.schema(schema).options(
        **_PARSE_OPTIONS, header=True, multiLine=True, lineSep="\n"
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("value string").text(path, lineSep="\n")


def export_csv(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> str:
    """Write ``df`` to the directory ``path`` as CSV files with headers, replacing any previous export.

    A file with quoted line breaks must be read by a single task, so ``max_records_per_file`` caps its size.
    """
    spark = df.sparkSession
    writer = df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=max_records_per_file)
    schema = ", ".join(f"`{name}` string" for name in df.columns)
    return publish_output(
        spark,
        path,
        writer.csv,
        lambda folder: _csv_reader(spark, schema).csv(folder, mode="PERMISSIVE"),
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with headers, failing on any header or record that does not match ``schema``."""
    return _csv_reader(spark, schema).csv(path, enforceSchema=False)


def read_large_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like ``read_csv``, but for external exports, which may be a single file of any size with CRLF line endings.

    Columns are matched by name, so they may come in any order.
    """
    fields = StructType.fromDDL(schema)
    records_df = read_csv_records(spark, path)
    headers_df = get_header_positions(records_df, fields.names)
    if mismatch := headers_df.filter("places IS NULL").first():
        raise ValueError(
            f"The header of {mismatch.file} does not name exactly these columns: {', '.join(fields.names)}"
        )
    error = raise_error(
        format_string("Record %d of %s is malformed", "position", "file")
    )
    typed_cols = (
        when(col("is_csv"), col(field.name)).otherwise(error).cast(field.dataType)
        for field in fields
    )
    return materialize(
        extract_columns_by_header(records_df, headers_df, fields.names)
        .select(*typed_cols)
        .toDF(*fields.names)
    )


def chunk_number(position_col: str, chunk_size: int) -> Column:
    """Return the 1-based chunk number for a 1-based record position."""
    if chunk_size < 1:
        raise ValueError("A chunk must hold at least one record.")
    return expr(f"({position_col} - 1) div {chunk_size} + 1")


def _chunk_writer(df: DataFrame, chunk_col: str, sort_col: str) -> DataFrameWriter:
    """Build a writer for one file per ``chunk_col`` value, sorted by ``sort_col``. The files omit both columns.

    Each chunk must be in a single partition, as it is after ``with_block_aligned_index``.
    """
    sorted_df = df.sortWithinPartitions(chunk_col, sort_col).drop(sort_col)
    return sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(chunk_col)


def split_csv(
    df: DataFrame, order_by: Column, chunk_size: int, first_batch_no: int = 1
) -> Callable[[str], None]:
    """Return a function that writes partitions ``batch_no=1``, ``batch_no=2``, ..., each one CSV file with a header.

    Records are sorted by ``order_by``, which must be unique. Every chunk but the last has exactly ``chunk_size``
    records, whereas Spark's ``maxRecordsPerFile`` would leave a short file at the end of every task.
    """
    batch_no = chunk_number("_position", chunk_size) + (first_batch_no - 1)
    indexed_df = with_block_aligned_index(
        df.withColumn("_order", order_by), "_order", "_position", chunk_size
    )
    chunked_df = indexed_df.drop("_order").withColumn("batch_no", batch_no)
    return (
        _chunk_writer(chunked_df, "batch_no", "_position").options(**_WRITE_OPTIONS).csv
    )


def split_text(
    records_df: DataFrame, header: str, chunk_col: str, chunk_size: int
) -> Callable[[str], None]:
    """Like ``split_csv``, but for raw ``record`` text that already has its ``position`` and ``chunk_col``."""
    # Emit the header with each chunk's first record, at position 0 so that it sorts first.
    record = struct("position", "record")
    header_row = struct(
        lit(0).cast("bigint").alias("position"), lit(header).alias("record")
    )
    lines = when(
        (col("position") - 1) % chunk_size == 0, array(header_row, record)
    ).otherwise(array(record))
    return _chunk_writer(
        records_df.select(chunk_col, inline(lines)), chunk_col, "position"
    ).text


def publish_chunks(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Publish chunks to the directory ``path``, replacing all existing chunks."""
    return publish_output(
        spark,
        path,
        write,
        lambda folder: with_file_position(_read_lines(spark, folder), "line"),
    )


def file_number(chunk_col: str) -> Column:
    """Extract the input file's number from a ``<chunk_col>=<n>`` directory or a name like ``sales_7.csv``.

    The result is null if neither pattern matches.
    """
    from_partition = regexp_extract(
        "_metadata.file_path", f"/{chunk_col}=([0-9]+)/[^/]*$", 1
    )
    from_filename = regexp_extract(
        try_url_decode("_metadata.file_name"), r"(?i)([0-9]+)\.csv(\.(gz|bz2|zst))?$", 1
    )
    return coalesce(from_partition.try_cast("bigint"), from_filename.try_cast("bigint"))


def last_chunk(spark: SparkSession, path: str) -> int:
    """Return the highest chunk number under ``path``, or 0 if there are no chunks."""
    return max(
        (
            int(folder.rpartition("=")[2])
            for folder in matching_paths(spark, f"{path}/batch_no=*")
        ),
        default=0,
    )


def read_chunks(
    spark: SparkSession, path: str, schema: str, numbers: Sequence[int] | None = None
) -> DataFrame:
    """Read all chunks, or only those in ``numbers``, including the ``batch_no`` partition column."""
    paths = (
        [path]
        if numbers is None
        else [f"{path}/batch_no={number}" for number in numbers]
    )
    return (
        _csv_reader(spark, f"{schema}, batch_no bigint")
        .option("basePath", path)
        .csv(paths)
    )


def with_file_position(records_df: DataFrame, output_col: str) -> DataFrame:
    """Add each record's 1-based position in its file, even across input splits. Call directly after the read."""
    with_metadata_df = records_df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_split": col("_metadata.file_block_start"),
            "_row": monotonically_increasing_id(),
        }
    )
    position = row_number().over(Window.partitionBy("_file").orderBy("_split", "_row"))
    return with_metadata_df.withColumn(output_col, position.cast("bigint")).drop(
        "_file", "_split", "_row"
    )
