"""Split large CSV files into numbered records in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know whether
it is inside quotes. Quote parity resolves this: the first and last lines of a multiline record have an
odd number of quotes, and all other lines have an even number.

Running counts are computed only on anchors: lines with an odd quote count, blank lines, and block and split
boundaries. All other lines derive their position from the next anchor, which avoids shuffling or sorting the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lit,
    raise_error,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cardfolio.functions.arrays import constant_array
from cardfolio.functions.csv_text import split_raw_fields, unquote_field
from cardfolio.operators.joins import fits_broadcast, lookup_join
from cardfolio.sources.scratch import materialize

# Lines per block. The search for a line's next anchor is limited to its own block.
_BLOCK_LINES = 512


def _read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read lines and assign each a unique ``row`` ID, consecutive within its input split."""
    lines_df = spark.read.schema("value string").text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
        r"value NOT IN ('', '\r') AS filled",
        "value",
    )


def _count_records_at_anchors(lines_df: DataFrame) -> DataFrame:
    """Count the records started in each split up to each anchor.

    Counts are computed for both possible initial states of the split: outside and inside quotes.
    """
    bounds_df = lines_df.groupBy("file", "split").agg(
        expr("array(min(row), max(row)) AS ends")
    )
    split_window = Window.partitionBy("file", "split").orderBy("row")
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    lines_between_anchors = coalesce(
        col("row") - lag("row").over(split_window) - 1, lit(0)
    )
    return (
        lines_df.filter(f"odd = 1 OR NOT filled OR (row + 1) % {_BLOCK_LINES} = 0")
        .drop("value")
        .unionByName(
            bounds_df.selectExpr(
                "file", "split", "explode(ends) AS row", "0 AS odd", "true AS filled"
            )
        )
        .groupBy("file", "split", "row")
        .agg(F.max("odd").alias("odd"), F.min("filled").alias("filled"))
        .withColumns(
            {
                "flipped": (F.sum("odd").over(running_window) - col("odd")) % 2 == 1,
                "filled_lines": lines_between_anchors + col("filled").cast("int"),
            }
        )
        .withColumns(
            {
                "if_outside": F.sum(expr("if(flipped, 0, filled_lines)")).over(
                    running_window
                ),
                "if_inside": F.sum(expr("if(flipped, filled_lines, 0)")).over(
                    running_window
                ),
            }
        )
    )


def _resolve_split_start_states(anchors_df: DataFrame, strict: bool) -> DataFrame:
    """Determine whether each split ``starts_inside`` quotes and how many records start before it (``begun``)."""
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("split")
    starts_inside = (F.sum("odd").over(running_window) - col("odd")) % 2 == 1
    if strict:
        error = raise_error(expr("'Unclosed quote in ' || file"))
        starts_inside = when(
            F.sum("odd").over(file_window) % 2 == 0, starts_inside
        ).otherwise(error)
    return (
        anchors_df.groupBy("file", "split")
        .agg(
            F.sum("odd").alias("odd"),
            F.max("if_outside").alias("if_outside"),
            F.max("if_inside").alias("if_inside"),
        )
        .withColumn("starts_inside", starts_inside)
        .withColumn("records", expr("if(starts_inside, if_inside, if_outside)"))
        .select(
            "file",
            "split",
            "starts_inside",
            (F.sum("records").over(running_window) - col("records")).alias("begun"),
        )
    )


def _with_record_positions(lines_df: DataFrame, strict: bool) -> DataFrame:
    """Add each line's record ``position`` and whether the line ``begins_outside`` quotes."""
    anchors_df = materialize(_count_records_at_anchors(lines_df))
    block = expr(f"row div {_BLOCK_LINES} AS block")
    blocks_df = materialize(
        lookup_join(
            anchors_df,
            materialize(_resolve_split_start_states(anchors_df, strict)),
            ["file", "split"],
            spread_by="row",
        )
        .withColumns(
            {"anchor": col("row"), "begins_outside": expr("flipped = starts_inside")}
        )
        .withColumn(
            "reached", expr("begun + if(starts_inside, if_inside, if_outside) - 1")
        )
        # A blank line between records takes the position of the next record.
        .withColumn("reached", expr("reached + int(begins_outside AND NOT filled)"))
        .groupBy(block)
        .agg(
            expr(
                "sort_array(collect_list(struct(anchor, begins_outside, reached))) AS anchors"
            )
        )
    )
    indexed_df = (
        lookup_join(lines_df.select("*", block), blocks_df, "block", spread_by="row")
        .selectExpr(
            *lines_df.columns,
            "inline(slice(filter(anchors, next -> next.anchor >= row), 1, 1))",
        )
        .selectExpr(
            *lines_df.columns,
            "begins_outside",
            "reached - if(begins_outside, anchor - row, 0) AS position",
        )
    )
    return indexed_df if fits_broadcast(blocks_df) else materialize(indexed_df, "zstd")


def read_csv_records(
    spark: SparkSession, paths: str | list[str], strict: bool = True
) -> DataFrame:
    """Read the raw text of each ``record`` with its ``file`` and ``position``. The header is at position 0.

    Blank lines between records are skipped. An unclosed quote raises an error in ``strict`` mode, and otherwise
    consumes the rest of its file.
    """
    lines_df = _with_record_positions(
        materialize(_read_numbered_lines(spark, paths), "zstd"), strict
    )
    is_single_line = expr("odd = 0 AND begins_outside")
    record_lines = sort_array(collect_list(struct("split", "row", "value")))["value"]
    multiline_df = (
        lines_df.filter(~is_single_line)
        .groupBy("file", "position")
        .agg(array_join(record_lines, "\n"))
    )
    return (
        lines_df.filter(is_single_line & col("filled"))
        .selectExpr("file", "position", "value AS record")
        .union(multiline_df)
    )


def _with_fields(records_df: DataFrame) -> DataFrame:
    trimmed_df = records_df.withColumn("record", rtrim("record", lit("\r")))
    return trimmed_df.selectExpr("*", f"{split_raw_fields('record')} AS fields")


def get_header_positions(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the header indices (``places``) of ``columns`` for each ``file``.

    ``places`` is null unless the header contains exactly those columns.
    """
    headers_df = _with_fields(records_df.filter("position = 0"))
    names_df = headers_df.selectExpr(
        "file", f"transform(fields, field -> {unquote_field('field')}) AS names"
    )
    indices = transform(
        constant_array(columns, "string"),
        lambda name: array_position("names", name) - 1,
    )
    indices = indices.cast("array<int>")
    is_valid_header = (size("names") == len(columns)) & (array_min(indices) >= 0)
    return materialize(
        names_df.select("file", when(is_valid_header, indices).alias("places"))
    )


def extract_columns_by_header(
    records_df: DataFrame, headers_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` as strings, plus ``is_csv``, to the records of the files in ``headers_df``.

    The values are only valid when ``is_csv`` is true. An unquoted empty field is null, and a quoted empty field
    is an empty string.
    """
    fields_df = _with_fields(
        lookup_join(
            records_df.filter("position > 0"),
            headers_df,
            "file",
            "inner",
            spread_by="position",
        )
    )
    field_exprs = (
        f"{unquote_field(f'get(fields, places[{i}])')} AS {name}"
        for i, name in enumerate(columns)
    )
    return fields_df.selectExpr(
        "*", f"array_size(fields) <=> {len(columns)} AS is_csv", *field_exprs
    ).drop("fields", "places")
