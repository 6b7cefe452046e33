"""Incremental batch loading: validate against constraints, quarantine invalid rows and insert new ones."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardfolio.model import (
    ACCOUNTS,
    CUSTOMERS,
    FEED,
    PRODUCT_BATCH,
    PRODUCTS,
    SIGNUPS,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    Table,
)
from cardfolio.operators.constraints import with_violation_reason
from cardfolio.operators.dedup import first_per_new_key
from cardfolio.operators.joins import union_all
from cardfolio.operators.ranking import assign_ids
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source, read_table
from cardfolio.sources.warehouse import Warehouse, create_working_copy

# Maps each target table to its input table and the business key they share.
_BATCH_SPECS_BY_TARGET = {
    PRODUCTS: (PRODUCT_BATCH, "product_code"),
    CUSTOMERS: (SIGNUPS, "customer_id"),
    ACCOUNTS: (SIGNUPS, "account_id"),
    TRANSACTIONS: (FEED, "trnx_id"),
}


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: the table before and after, the validated batch with ``reason``, and the inserted rows."""

    target: Table
    before: DataFrame
    screened: DataFrame
    added: DataFrame
    after: DataFrame

    def counts(self) -> DataFrame:
        """Return the load's row counts as a single-row DataFrame."""
        labeled_df = union_all(
            [
                self.before.selectExpr("'before' AS kind"),
                self.screened.selectExpr(
                    "if(reason IS NULL, 'valid', 'invalid') AS kind"
                ),
                self.added.selectExpr("'added' AS kind"),
                self.after.selectExpr("'after' AS kind"),
            ]
        )
        return labeled_df.selectExpr(
            f"'{self.target.name}' AS table_name",
            "count_if(kind = 'before') AS rows_before",
            "count_if(kind = 'invalid') AS invalid",
            "count_if(kind = 'valid') - count_if(kind = 'added') AS skipped",
            "count_if(kind = 'added') AS added",
            "count_if(kind = 'after') AS rows_after",
        )


def load_batch(
    warehouse: Warehouse,
    target: Table,
    batch_df: DataFrame,
    parents: Mapping[Table, DataFrame],
) -> LoadResult:
    """Insert a batch's new, valid rows into the target table and quarantine the invalid ones.

    Existing rows are never updated. Valid rows are deduplicated on the business key and on each unique
    column, keeping the earliest. Transactions get surrogate ids that continue from the table's maximum.
    """
    input_table, business_key = _BATCH_SPECS_BY_TARGET[target]
    existing_df = warehouse.read(target)
    validated_df = materialize(
        with_violation_reason(
            batch_df.distinct(), input_table, target, [business_key], parents
        )
    )
    warehouse.quarantine(
        input_table, validated_df.filter(col("reason").isNotNull()), target
    )

    shared_columns = [name for name in target.columns if name in input_table.columns]
    valid_df = validated_df.filter(col("reason").isNull()).select(
        input_table.key, *shared_columns
    )
    new_df = materialize(
        first_per_new_key(valid_df, existing_df, business_key, input_table.key)
    )
    for column in target.unique:
        deduplicated_df = first_per_new_key(
            new_df.filter(col(column).isNotNull()), existing_df, column, input_table.key
        )
        new_df = materialize(
            deduplicated_df.unionByName(new_df.filter(col(column).isNull()))
        )
    if business_key != target.key:
        new_df = assign_ids(new_df, input_table.key, existing_df)
    warehouse.append_rows(target, new_df)
    return LoadResult(target, existing_df, validated_df, new_df, warehouse.read(target))


def insert_products_if_absent(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert the batch's new products, leaving existing ones unchanged, and return the resulting table.

    ``inserted`` flags the products that are not in the source's products table.
    """
    warehouse = create_working_copy(spark, source, output, PRODUCTS)
    source_products = read_table(spark, source, PRODUCTS).select(
        "product_code", lit(False).alias("inserted")
    )
    result = load_batch(
        warehouse, PRODUCTS, read_table(spark, source, PRODUCT_BATCH), {}
    )
    return result.after.join(source_products, "product_code", "left").fillna(
        {"inserted": True}
    )


def append_new_transactions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append the feed's new transactions to the fact table, and return the rows inserted by this run.

    The first valid message per transaction is kept. Ids continue from the current maximum, in feed order.
    """
    warehouse = create_working_copy(spark, source, output, TRANSACTIONS)
    parents = {
        table: read_table(spark, source, table) for table in TRANSACTIONS.parents
    }
    result = load_batch(
        warehouse, TRANSACTIONS, read_table(spark, source, FEED), parents
    )
    return result.added.select(
        "id",
        "feed_seq",
        "trnx_id",
        "account_id",
        "product_code",
        "trnx_amt",
        "trnx_date",
        "status",
    )


def refresh_warehouse(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally load new products, signups and transactions, and return each table's row counts.

    Parent tables are loaded first, so a foreign key may reference a row from the same run.
    """
    warehouse = create_working_copy(spark, source, output, *WAREHOUSE_TABLES)
    table_counts = []
    for target, (input_table, _) in _BATCH_SPECS_BY_TARGET.items():
        parents = {table: warehouse.read(table) for table in target.parents}
        table_counts.append(
            load_batch(
                warehouse, target, read_table(spark, source, input_table), parents
            ).counts()
        )
    return union_all(table_counts)
