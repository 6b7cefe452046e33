"""Type validation and reconciliation of incoming CSV chunk files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, lower, when

from cardfolio.model import CHUNK_LINES, TRANSACTIONS, Field
from cardfolio.operators.constraints import audit_types
from cardfolio.operators.joins import lookup_join
from cardfolio.sources.chunk_lines import (
    select_valid_records,
    parse_records,
    split_records,
)
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source, read_table

_IDS_PER_BLOCK = 2**16


def audit_column_types(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw CSV values per transaction column that are null, too long, unparsable, overflowing or valid.

    Lines that are malformed CSV or have the wrong number of fields are excluded.
    """
    return audit_types(
        split_records(read_table(spark, source, CHUNK_LINES)),
        TRANSACTIONS,
        where=col("is_csv"),
    )


def _normalize_for_comparison(col_name: str, field: Field) -> Column:
    """Lowercase UUIDs and treat null strings as empty, as these differences are insignificant or lost in CSV."""
    if field.type != "string":
        return col(col_name)
    return coalesce(lower(col_name) if field.is_uuid else col(col_name), lit(""))


def _filter_to_id_blocks(stored_df: DataFrame, records: DataFrame) -> DataFrame:
    """Filter stored rows to the id blocks found in ``records``, as chunks usually cover little of the table."""
    block = expr(f"id div {_IDS_PER_BLOCK}")
    blocks = materialize(records.select(block.alias("block")).distinct())
    return lookup_join(
        stored_df.withColumn("block", block),
        blocks,
        "block",
        "left_semi",
        spread_by="id",
    )


def reconcile_chunks_with_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per value mismatch between valid chunk records and the fact table, e.g. a lost leading zero.

    A record whose id is missing from the fact table is reported once, under the column ``id``.
    """
    records = select_valid_records(
        materialize(
            parse_records(read_table(spark, source, CHUNK_LINES)).drop("raw_line")
        )
    )
    stored_df = _filter_to_id_blocks(read_table(spark, source, TRANSACTIONS), records)
    stored_df = stored_df.selectExpr(
        "id", *(f"{name} AS stored_{name}" for name in TRANSACTIONS.columns)
    )
    mismatch_exprs = [
        when(
            ~_normalize_for_comparison(field.name, field).eqNullSafe(
                _normalize_for_comparison(f"stored_{field.name}", field)
            ),
            field.name,
        )
        for field in TRANSACTIONS.fields_except("id")
    ]
    mismatched_cols = when(col("stored_id").isNull(), array(lit("id"))).otherwise(
        array(*mismatch_exprs)
    )
    return (
        lookup_join(records, stored_df, "id", spread_by="line_id")
        .select("line_id", explode(mismatched_cols).alias("column_name"), "id")
        .filter(col("column_name").isNotNull())
    )
