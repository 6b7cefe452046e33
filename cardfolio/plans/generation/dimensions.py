"""Synthetic products, customers and accounts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_sub,
    format_string,
    lit,
    substring,
)

from cardfolio.functions.hashing import stable_uuid
from cardfolio.functions.series import weighted_round_robin, round_robin
from cardfolio.model import ACCOUNTS, CUSTOMERS, PRODUCTS, WAREHOUSE_TABLES
from cardfolio.operators.constraints import enforce_constraints
from cardfolio.operators.joins import lookup_join
from cardfolio.plans.generation.catalogs import (
    DEFAULT_GENERATION_CONFIG,
    GenerationConfig,
    standard_products,
)
from cardfolio.sources.tables import Source, conform_to_schema, read_table
from cardfolio.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Values assigned round-robin to customers and accounts; states and cities are paired by index.
_MARITAL_STATUSES = ("Single", "Married", "Divorced")
_STATES = ("New York", "California", "Texas", "Florida", "Illinois")
_CITIES = ("New York City", "Los Angeles", "Houston", "Miami", "Chicago")
_ACCOUNT_TYPES = ("Credit Card", "Checking")

# Percentage of accounts assigned to each product code.
_PRODUCT_MIX = {101: 40, 102: 25, 104: 22, 103: 13}


def generate_account_holders(
    spark: SparkSession,
    num_customers: int,
    recipe: GenerationConfig = DEFAULT_GENERATION_CONFIG,
) -> DataFrame:
    """Generate ``num_customers`` customers with one account each, as rows with both tables' columns."""
    row_id = col("id")
    row_id_str = row_id.cast("string")
    age = (21 + row_id % 55).cast("int")
    today = lit(recipe.today)
    columns = {
        "customer_id": stable_uuid("customer_id", row_id, recipe.seed),
        "customer_age": age,
        "marital_status": round_robin(row_id, _MARITAL_STATUSES),
        "customer_contact_no": concat(
            lit("+1-555-"), substring((1000 + row_id % 50000).cast("string"), 1, 4)
        ),
        "customer_email": concat(lit("user_"), row_id_str, lit("@example.com")),
        "customer_birthdate": add_months(today, -12 * age),
        "state": round_robin(row_id, _STATES),
        "city": round_robin(row_id, _CITIES),
        "country": lit("United States"),
        "zipcode": (10001 + row_id % 80000).cast("string"),
        "account_id": stable_uuid("account_id", row_id, recipe.seed),
        "product_code": weighted_round_robin(row_id, _PRODUCT_MIX).cast("bigint"),
        # Unlike lpad, format_string does not truncate numbers longer than eight digits.
        "account_number": format_string("ACCT-%08d", row_id),
        "account_type": round_robin(row_id, _ACCOUNT_TYPES),
        "account_start_date": date_sub(today, (30 + row_id % 700).cast("int")),
        "account_end_date": lit(None).cast("date"),
    }
    return spark.range(1, num_customers + 1).withColumns(columns).drop("id")


def seed_warehouse(
    warehouse: Warehouse,
    customers: int,
    recipe: GenerationConfig = DEFAULT_GENERATION_CONFIG,
) -> int:
    """Create the tables and insert missing products, customers and accounts; return the total customer count.

    Constraints are checked on the union of existing and new rows, so a violation aborts before any
    row is written. Ids are derived from the row number, so customer and account keys match even
    when they are written by different runs.
    """
    warehouse.create_tables(*WAREHOUSE_TABLES)
    account_holders = generate_account_holders(warehouse.spark, customers, recipe)
    seed_data = {
        PRODUCTS: standard_products(warehouse.spark),
        CUSTOMERS: account_holders,
        ACCOUNTS: account_holders,
    }
    new_rows_by_table = {
        table: warehouse.unstored(table, conform_to_schema(df, table))
        for table, df in seed_data.items()
    }

    enforce_constraints(
        {
            table: warehouse.read(table).unionByName(df)
            for table, df in new_rows_by_table.items()
        }
    )
    for table, df in new_rows_by_table.items():
        warehouse.append_rows(table, df)

    customer_count = warehouse.read(CUSTOMERS).count()
    log.info("%s holds %d customers", warehouse.name_of(CUSTOMERS), customer_count)
    return customer_count


def seed_dimensions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    customers: int | None = None,
    schema: str | None = None,
    recipe: GenerationConfig = DEFAULT_GENERATION_CONFIG,
) -> DataFrame:
    """Create the schema and seed the dimensions; return the stored accounts with customer and product details.

    ``customers`` defaults to the number of customers in the source.
    """
    warehouse = Warehouse(spark, output, schema)
    seed_warehouse(
        warehouse,
        (
            read_table(spark, source, CUSTOMERS).count()
            if customers is None
            else customers
        ),
        recipe,
    )
    account_holders = warehouse.read(ACCOUNTS).join(
        warehouse.read(CUSTOMERS), "customer_id"
    )
    return lookup_join(
        account_holders,
        warehouse.read(PRODUCTS),
        "product_code",
        spread_by="account_id",
    ).select(
        "account_number",
        *CUSTOMERS.columns,
        *(
            "account_id",
            "product_code",
            "account_type",
            "account_start_date",
            "account_end_date",
        ),
        *("credit_line", "apr", "cashback_pct"),
    )
