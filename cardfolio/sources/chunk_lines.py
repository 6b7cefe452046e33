"""Parse the raw lines of incoming CSV chunk files into typed transactions.

Each line is parsed independently, so a malformed line never affects the others. All functions
support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cardfolio.functions.csv_text import (
    field_text,
    parse_failure_reason,
    parse_value,
    split_fields,
)
from cardfolio.model import CHUNK_LINES, TRANSACTIONS, Field

HEADER = ",".join(TRANSACTIONS.columns)


def is_record() -> Column:
    """Return a predicate that is true when ``raw_line`` is neither empty nor a header."""
    line = col("raw_line")
    return (line != "") & ~line.startswith(f"{TRANSACTIONS.key},")


def split_records(lines: DataFrame) -> DataFrame:
    """Add the 18 transaction columns as strings, plus ``is_csv``. The values are only valid when it is true."""
    field_exprs = [
        f"{field_text(f'get(fields, {i})')} AS {name}"
        for i, name in enumerate(TRANSACTIONS.columns)
    ]
    return (
        lines.filter(is_record())
        .selectExpr("*", f"{split_fields('raw_line')} AS fields")
        .selectExpr(
            *CHUNK_LINES.columns,
            f"array_size(fields) <=> {len(field_exprs)} AS is_csv",
            *field_exprs,
        )
    )


def parse_text_fields(
    text_df: DataFrame, fields: Sequence[Field], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols``, the typed fields and ``problem``: the record's first error, or null if valid.

    Materialize the result before filtering on it. Otherwise Spark duplicates the parsing expressions in the filter.
    """
    error_cases = " ".join(
        f"WHEN {f.name} IS NOT NULL AND {f.name}_value IS NULL THEN '{f.name}: ' || {parse_failure_reason(f.name, f)}"
        for f in fields
    )
    return text_df.selectExpr(
        "*", *(f"{parse_value(f.name, f)} AS {f.name}_value" for f in fields)
    ).selectExpr(
        *passthrough_cols,
        *(f"{f.name}_value AS {f.name}" for f in fields),
        f"CASE WHEN NOT is_csv THEN 'invalid_csv' WHEN id IS NULL THEN 'id: missing' {error_cases} END AS problem",
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Add the 18 typed transaction columns and ``problem``; see ``parse_text_fields``."""
    return parse_text_fields(
        split_records(lines), TRANSACTIONS.fields, CHUNK_LINES.columns
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Select ``line_id``, ``batch_no`` and the typed columns of the records that parsed without errors."""
    return parsed_df.filter(col("problem").isNull()).select(
        "line_id", "batch_no", *TRANSACTIONS.columns
    )
