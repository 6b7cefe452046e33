"""End-to-end build of a synthetic warehouse: generation, validation, table layout and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from cardfolio.functions.money import total
from cardfolio.model import CUSTOMERS, MERCHANTS, TRANSACTIONS, WAREHOUSE_TABLES
from cardfolio.operators.constraints import enforce_constraints
from cardfolio.plans.generation.catalogs import (
    DEFAULT_GENERATION_CONFIG,
    GenerationConfig,
    standard_merchants,
)
from cardfolio.plans.generation.dimensions import seed_warehouse
from cardfolio.plans.generation.transactions import (
    populate_transaction_columns,
    get_accounts_with_customer,
    generate_slots_by_stride,
    generate_slots_per_account,
)
from cardfolio.plans.portfolio import Portfolio
from cardfolio.sources.csv_files import export_csv, read_csv
from cardfolio.sources.layout import ACCOUNT_LAYOUT, CUSTOMER_LAYOUT
from cardfolio.sources.tables import Source, read_table
from cardfolio.sources.warehouse import Warehouse


def build_fact(
    warehouse: Warehouse,
    fixed_volume: int,
    recipe: GenerationConfig = DEFAULT_GENERATION_CONFIG,
) -> int:
    """Write the per-account batch followed by the fixed-volume batch; return the per-account batch's last id.

    Ids are assigned before existing rows are filtered out, so they are contiguous from 1 no matter
    where a previous run was interrupted.
    """
    accounts = get_accounts_with_customer(
        Portfolio(warehouse.spark, warehouse.location)
    )
    per_account_slots = generate_slots_per_account(accounts, recipe)
    per_account_count = per_account_slots.count()
    fixed_volume_slots = generate_slots_by_stride(
        accounts, fixed_volume, recipe
    ).withColumn("id", per_account_count + col("position"))
    new_slots = warehouse.unstored(
        TRANSACTIONS,
        per_account_slots.withColumn("id", col("position")).unionByName(
            fixed_volume_slots
        ),
    )
    warehouse.append_rows(
        TRANSACTIONS,
        populate_transaction_columns(new_slots, warehouse.read(MERCHANTS), recipe),
        sort_across_files=True,
    )
    return per_account_count


def build_warehouse(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    customers: int | None = None,
    transactions: int | None = None,
    schema: str | None = None,
    recipe: GenerationConfig = DEFAULT_GENERATION_CONFIG,
) -> DataFrame:
    """Create, populate, validate, lay out and export a synthetic warehouse; return totals read from the export.

    ``transactions`` is the size of the fixed-volume batch, which follows a per-account batch of about
    ten transactions per customer. Omitted sizes default to the source's row counts; the source is not
    read otherwise. Rerunning with the same sizes resumes an interrupted build.
    """
    customers = (
        read_table(spark, source, CUSTOMERS).count() if customers is None else customers
    )
    transactions = (
        read_table(spark, source, TRANSACTIONS).count()
        if transactions is None
        else transactions
    )

    warehouse = Warehouse(spark, output, schema)
    seed_warehouse(warehouse, customers, recipe)
    warehouse.insert_if_absent(MERCHANTS, standard_merchants(spark))
    first_batch_last_id = build_fact(warehouse, transactions, recipe)

    tables = {table: warehouse.read(table) for table in WAREHOUSE_TABLES}
    # The dimension tables were already validated during seeding.
    enforce_constraints(tables, only=[TRANSACTIONS])
    for layout in (CUSTOMER_LAYOUT, ACCOUNT_LAYOUT):
        layout.write(tables[layout.table], warehouse.location)
    export_path = export_csv(tables[TRANSACTIONS], f"{warehouse.location}/export")

    batch_window = Window.partitionBy("batch")
    return (
        read_csv(spark, export_path, TRANSACTIONS.schema)
        .withColumn("batch", when(col("id") <= first_batch_last_id, 1).otherwise(2))
        .groupBy("batch", "merchant_code", "status")
        .agg(
            count("*").alias("transactions"),
            count_distinct("account_id").alias("accounts"),
            total("fees").alias("fees"),
            F.min(F.min("id")).over(batch_window).alias("batch_first_id"),
            F.max(F.max("id")).over(batch_window).alias("batch_last_id"),
        )
    )
