"""Schemas of the portfolio's tables: columns, types, maximum string lengths and keys."""

from __future__ import annotations

from dataclasses import dataclass

APPROVED = "APPROVED"
DECLINED = "DECLINED"
CHARGEBACK = "CHARGEBACK_PROCESSED"
DUPLICATE = "DUPLICATE_BATCH"

OFFER = "offer"
CONTROL = "control"

# Partition column of a fact table partitioned by month: the first day of the business date's month.
MONTH = "trnx_month"


@dataclass(frozen=True)
class Field:
    """A column definition. ``length`` is the maximum string length in characters."""

    name: str
    type: str
    length: int | None = None
    is_uuid: bool = False


def text(name: str, length: int | None = None) -> Field:
    return Field(name, "string", length)


def uuid_field(name: str) -> Field:
    return Field(name, "string", is_uuid=True)


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    A foreign key is a column with the same name as the primary key of one of the ``parents``.
    Parquet does not enforce these constraints; ``cardfolio.operators.constraints`` does.
    """

    name: str
    fields: tuple[Field, ...]
    key: str
    unique: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def fields_except(self, name: str) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.name != name)


PRODUCTS = Table(
    "dim_products",
    (
        Field("product_code", "bigint"),
        text("product_name", 100),
        Field("credit_line", "decimal(12,2)"),
        Field("apr", "decimal(5,2)"),
        Field("cashback_pct", "decimal(5,2)"),
    ),
    key="product_code",
)

MERCHANTS = Table(
    "dim_merchants",
    (
        text("merchant_code", 50),
        text("merchant_code_description", 175),
        text("category"),
    ),
    key="merchant_code",
)

CUSTOMERS = Table(
    "dim_customers",
    (
        uuid_field("customer_id"),
        Field("customer_age", "int"),
        text("marital_status", 20),
        text("customer_contact_no", 20),
        text("customer_email", 100),
        Field("customer_birthdate", "date"),
        text("state", 50),
        text("city", 50),
        text("country", 50),
        text("zipcode", 10),
    ),
    key="customer_id",
)

ACCOUNTS = Table(
    "dim_accounts",
    (
        uuid_field("account_id"),
        uuid_field("customer_id"),
        Field("product_code", "bigint"),
        text("account_number", 20),
        text("account_type", 20),
        Field("account_start_date", "date"),
        Field("account_end_date", "date"),
    ),
    key="account_id",
    unique=("account_number",),
    parents=(CUSTOMERS, PRODUCTS),
)

TRANSACTIONS = Table(
    "fact_transactions",
    (
        Field("id", "bigint"),
        uuid_field("account_id"),
        Field("product_code", "bigint"),
        text("merchant_code", 50),
        text("merchant_code_description", 175),
        text("credit_card_number", 15),
        uuid_field("trnx_id"),
        Field("trnx_amt", "decimal(10,2)"),
        Field("trnx_date", "date"),
        Field("trx_timestamp", "timestamp_ntz"),
        text("location_zipcode", 50),
        text("ip_address", 45),
        text("credit_line", 50),
        Field("fees", "decimal(10,2)"),
        Field("interest", "decimal(10,2)"),
        Field("credits", "decimal(10,2)"),
        Field("previous_balance", "decimal(12,2)"),
        text("status", 50),
    ),
    key="id",
    parents=(ACCOUNTS, PRODUCTS),
)

# The fact table as written by a bulk load, where batch_no identifies each row's source file.
CHUNKED_TRANSACTIONS = Table(
    TRANSACTIONS.name, (*TRANSACTIONS.fields, Field("batch_no", "bigint")), key="id"
)

# Listed in write order: parent tables before child tables.
WAREHOUSE_TABLES = (PRODUCTS, CUSTOMERS, ACCOUNTS, TRANSACTIONS)

PRODUCT_BATCH = Table(
    "incoming_products", (Field("row_seq", "bigint"), *PRODUCTS.fields), key="row_seq"
)

# Signups and feed messages have at-least-once delivery: rows with the same key are duplicates.
SIGNUPS = Table(
    "incoming_signups",
    (
        Field("signup_seq", "bigint"),
        *CUSTOMERS.fields,
        *ACCOUNTS.fields_except("customer_id"),
    ),
    key="signup_seq",
)

FEED = Table(
    "incoming_transactions",
    (
        Field("feed_seq", "bigint"),
        Field("received_at", "timestamp_ntz"),
        *TRANSACTIONS.fields_except("id"),
    ),
    key="feed_seq",
)

CHUNK_LINES = Table(
    "chunk_lines",
    (Field("line_id", "bigint"), Field("batch_no", "bigint"), text("raw_line")),
    key="line_id",
)

# A customer may be assigned to the offer trial more than once; only the first assignment took effect.
ASSIGNMENTS = Table(
    "offer_assignments",
    (
        Field("assignment_id", "bigint"),
        uuid_field("customer_id"),
        Field("stratum", "int"),
        text("arm"),
        Field("launch_date", "date"),
    ),
    key="assignment_id",
)

TRIAL_TRANSACTIONS = Table("offer_transactions", TRANSACTIONS.fields, key="id")

INPUT_TABLES = (
    *(*WAREHOUSE_TABLES, MERCHANTS),
    *(PRODUCT_BATCH, SIGNUPS, FEED, CHUNK_LINES),
    *(ASSIGNMENTS, TRIAL_TRANSACTIONS),
)
