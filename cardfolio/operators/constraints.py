"""Whole-table validation of the key, length and foreign key constraints that a database would enforce per row."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from cardfolio.functions.csv_text import (
    OVERFLOW,
    TOO_LONG,
    UNPARSABLE,
    parse_failure_reason,
    parse_value,
)
from cardfolio.model import Field, Table
from cardfolio.operators.joins import (
    anti_join,
    estimated_bytes,
    fits_broadcast,
    lookup_join,
    union_all,
)
from cardfolio.session import get_shuffle_partitions, temporary_settings
from cardfolio.sources.scratch import materialize

NULL_KEY = "null_key"

_TYPE_AUDIT_OUTCOMES = ("nulls", TOO_LONG, UNPARSABLE, OVERFLOW, "valid")

# The count aggregation uses about 100 bytes of task memory per distinct value.
_ROWS_PER_TASK = 1_000_000
_MAX_SPLIT_BYTES = 128 << 20


class ConstraintViolation(Exception):
    """Raised when stored data violates a constraint that the job relies on or should have established."""


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(column).agg(count("*").alias("row_count"))


def _in_bounded_tasks(violations: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute ``violations``, an aggregation over ``rows``, with the task count scaled to the input row count.

    Spark sizes tasks by compressed bytes. Keys compress so well that one task would get many millions of rows.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(rows.count() / _ROWS_PER_TASK)
    if num_tasks <= 1:
        return violations
    settings = {
        "spark.sql.files.maxPartitionBytes": str(
            min(estimated_bytes(rows) // num_tasks + 1, _MAX_SPLIT_BYTES)
        ),
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        return materialize(violations)


def audit_primary_key(rows: DataFrame, column: str) -> DataFrame:
    """Return the null or duplicate key values, each with its ``row_count``."""
    violations = _value_counts(rows, column).filter(
        col(column).isNull() | (col("row_count") > 1)
    )
    return _in_bounded_tasks(violations, rows)


def audit_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values of a column, each with its ``row_count``. Multiple nulls are allowed."""
    return audit_primary_key(rows.filter(col(column).isNotNull()), column)


def audit_foreign_key(rows: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the non-null foreign key values missing from the parent table, each with its ``row_count``."""
    key_counts = _value_counts(rows.filter(col(column).isNotNull()), column)
    return _in_bounded_tasks(
        key_counts.join(parent.select(column), column, "left_anti"), rows
    )


def audit_types(
    raw_df: DataFrame, table: Table, where: Column | bool = True
) -> DataFrame:
    """Count the null, too long, unparsable, overflowing and valid values in each column of a table read as strings.

    Only rows that match ``where`` are counted.
    """

    def classify_value(field: Field) -> Column:
        column = field.name
        non_null_outcome = f"IF({parse_value(column, field)} IS NULL, {parse_failure_reason(column, field)}, 'valid')"
        return expr(f"IF({column} IS NULL, 'nulls', {non_null_outcome}) AS {column}")

    # There are few distinct combinations of outcomes, so aggregate before unpivoting.
    outcome_counts = (
        raw_df.select(lit(where).alias("counts"), *map(classify_value, table.fields))
        .groupBy(table.columns)
        .agg(count_if("counts").alias("rows"))
        .unionByName(
            raw_df.sparkSession.sql("SELECT 0L AS rows"), allowMissingColumns=True
        )
    )
    return (
        outcome_counts.unpivot("rows", table.columns, "column_name", "verdict")
        .groupBy("column_name")
        .agg(
            *(
                F.sum(when(col("verdict") == outcome, col("rows")).otherwise(0)).alias(
                    outcome
                )
                for outcome in _TYPE_AUDIT_OUTCOMES
            )
        )
    )


def format_violations(
    violations: DataFrame, table: Table, column: str, value_name: str = "value"
) -> DataFrame:
    """Convert an audit result to a schema common to all tables and columns."""
    return violations.select(
        lit(table.name).alias("table_name"),
        lit(column).alias("column_name"),
        col(column).cast("string").alias(value_name),
        "row_count",
    )


def enforce_constraints(
    tables: Mapping[Table, DataFrame], only: Sequence[Table] | None = None
) -> None:
    """Raise ``ConstraintViolation`` with a few examples if any primary, unique or foreign key is violated.

    If ``only`` is given, just those tables are validated and the rest are used for foreign key lookups.
    """
    reports = []
    for table in only or tables:
        rows = tables[table]
        audits = {table.key: audit_primary_key(rows, table.key)}
        audits |= {column: audit_unique(rows, column) for column in table.unique}
        audits |= {
            parent.key: audit_foreign_key(rows, tables[parent], parent.key)
            for parent in table.parents
        }
        reports += [
            format_violations(violations, table, column)
            for column, violations in audits.items()
        ]
    if examples := union_all(reports).take(5):
        messages = (
            f"{row.table_name}.{row.column_name} = {row.value} on {row.row_count} row(s)"
            for row in examples
        )
        raise ConstraintViolation("; ".join(messages))


def exceeds_length(table: Table) -> Column:
    """Return whether any of the table's string columns exceeds its declared maximum length."""
    checks = [
        f"length({field.name}) > {field.length}"
        for field in table.fields
        if field.length
    ]
    return expr(f"coalesce({' OR '.join(checks)}, false)")


def _with_orphan_flag(
    rows: DataFrame, keys: DataFrame, parent: DataFrame, flag_col: str, spread_by: str
) -> DataFrame:
    """Flag rows whose foreign key, the only column in ``keys``, is non-null but missing from the parent table."""
    [column] = keys.columns
    parent_keys = parent.select(column, lit(False).alias(flag_col))
    if fits_broadcast(parent_keys):
        joined = lookup_join(rows, parent_keys, column, spread_by=spread_by)
        return joined.withColumn(flag_col, coalesce(flag_col, col(column).isNotNull()))
    # Orphan keys are usually few, so joining to them instead of the parent avoids shuffling the wide rows.
    orphan_keys = materialize(anti_join(keys.dropna().distinct(), parent, column))
    return lookup_join(
        rows, orphan_keys.withColumn(flag_col, lit(True)), column, spread_by=spread_by
    )


def with_violation_reason(
    rows: DataFrame,
    source: Table,
    target: Table,
    keys: list[str],
    parents: Mapping[Table, DataFrame],
) -> DataFrame:
    """Add a ``reason`` column with the first ``target`` constraint that each row violates, or null if it is valid.

    Checks apply in order: ``null_key`` for a null in any of ``keys``, ``too_long``, then per parent
    ``unknown_account``, ``unknown_customer`` or ``unknown_product``. Null foreign keys are allowed.
    """
    reason = when(expr(" OR ".join(f"{key} IS NULL" for key in keys)), NULL_KEY)
    reason = reason.when(exceeds_length(target), TOO_LONG)
    flagged = rows
    for table, parent in parents.items():
        flag_col = f"unknown_{table.key.partition('_')[0]}"
        flagged = _with_orphan_flag(
            flagged, rows.select(table.key), parent, flag_col, source.key
        )
        reason = reason.when(col(flag_col), flag_col)
    return flagged.select(*rows.columns, reason.alias("reason"))
