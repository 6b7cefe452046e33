"""Tests for synthetic data generation (vs. a plain Python reference) and resumable warehouse builds."""

import hashlib
import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardfolio.model import ACCOUNTS, CUSTOMERS, MERCHANTS, PRODUCTS, TRANSACTIONS
from cardfolio.operators.constraints import ConstraintViolation
from cardfolio.plans.generation.build import build_warehouse
from cardfolio.plans.generation.catalogs import (
    DEFAULT_GENERATION_CONFIG,
    standard_merchants,
)
from cardfolio.plans.generation.dimensions import (
    generate_account_holders,
    seed_dimensions,
    seed_warehouse,
)
from cardfolio.plans.generation.transactions import (
    populate_transaction_columns,
    populate_transactions_fixed_volume,
    populate_transactions_per_account,
    generate_slots_by_stride,
)
from cardfolio.plans.offer.baseline import baseline_spend
from cardfolio.sources.tables import literal_rows
from cardfolio.sources.warehouse import Warehouse
from tests.support import (
    add_file,
    sort_rows,
    collect_sorted_rows,
    fail_before_append,
    read_stored_rows,
    read_table_rows,
)

PRODUCT_TERMS = {
    101: "5000 19.99 3",
    102: "10000 24.99 6",
    103: "25000 0 8",
    104: "15000 0 4",
}
ZIP_RANGES = [
    ("10001", "10483"),
    ("27001", "27800"),
    ("75001", "75999"),
    ("01001", "02200"),
    ("85001", "85500"),
]


def text_hash(text):
    return int(hashlib.md5(f"42|hash|{text}".encode()).hexdigest()[:8], 16)


def read_accounts_with_customer(source):
    customer_ids = {row["customer_id"] for row in read_table_rows(source, CUSTOMERS)}
    accounts = [
        row
        for row in read_table_rows(source, ACCOUNTS)
        if row["customer_id"] in customer_ids
    ]
    return sorted(accounts, key=lambda row: row["account_id"])


def assert_matches_generation_rules(row, account, descriptions, block_of_account):
    n = row.n
    account_number = account["account_number"]
    card_number = trnx_date = None
    if account_number is not None:
        row_hash = text_hash(f"{account_number}{n}")
        block = (text_hash(account_number) if block_of_account else row_hash) % 14
        card_number = f"37{row_hash:013d}"
        trnx_date = date(2024, 12, 1) + timedelta(
            30 * block + (15 + text_hash(n) % 15 if row_hash % 2 else text_hash(n) % 14)
        )
    status_by_modulus = {
        50: "DUPLICATE_BATCH",
        20: "CHARGEBACK_PROCESSED",
        5: "DECLINED",
        1: "APPROVED",
    }
    expected = {
        "account_id": account["account_id"],
        "product_code": account["product_code"],
        "merchant_code": str(9135 + n % 16),
        "merchant_code_description": descriptions.get(str(9135 + n % 16)),
        "credit_card_number": card_number,
        "trnx_date": trnx_date,
        "trx_timestamp": datetime(2026, 1, 25) - timedelta(minutes=n % 525_600),
        "ip_address": f"192.168.{n % 255}.{7 * n % 255}",
        "credit_line": "Credit_card",
        "fees": 0 if n % 10 else 39,
        "status": next(
            status for modulus, status in status_by_modulus.items() if n % modulus == 0
        ),
    }
    assert {name: row[name] for name in expected} == expected
    assert str(uuid.UUID(row.trnx_id, version=4)) == row.trnx_id
    assert 10 <= row.trnx_amt <= 1500 and 0 <= row.previous_balance <= 3000
    assert 0 <= row.interest <= (0 if n % 8 else 50) and 0 <= row.credits <= (
        0 if n % 4 else 200
    )
    assert (
        len(row.location_zipcode) == 5
        and ZIP_RANGES[n % 5][0] <= row.location_zipcode <= ZIP_RANGES[n % 5][1]
    )


def read_merchant_descriptions(source):
    return {
        code: description
        for code, description, _ in read_stored_rows(source, MERCHANTS)
    }


def test_seeded_dimensions_match_generation_rules(spark, medium):
    rows = seed_dimensions(spark, medium).orderBy("account_number").collect()
    assert (
        len({key for row in rows for key in (row.customer_id, row.account_id)})
        == 2 * len(rows)
        == 1000
    )
    for n, row in enumerate(rows, start=1):
        product_code = (
            101
            if n % 100 <= 39
            else 102 if n % 100 <= 64 else 104 if n % 100 <= 86 else 103
        )
        assert tuple(row) == (
            f"ACCT-{n:08d}",
            str(uuid.UUID(row.customer_id, version=4)),
            21 + n % 55,
            ["Single", "Married", "Divorced"][n % 3],
            f"+1-555-{1000 + n}",
            f"user_{n}@example.com",
            date(2005 - n % 55, 1, 25),
            ["New York", "California", "Texas", "Florida", "Illinois"][n % 5],
            ["New York City", "Los Angeles", "Houston", "Miami", "Chicago"][n % 5],
            "United States",
            str(10001 + n),
            str(uuid.UUID(row.account_id, version=4)),
            product_code,
            "Checking" if n % 2 else "Credit Card",
            date(2026, 1, 25) - timedelta(30 + n % 700),
            None,
            *map(Decimal, PRODUCT_TERMS[product_code].split()),
        )


def test_phones_and_zip_codes_wrap_in_large_portfolio(spark):
    holders_df = generate_account_holders(spark, 80_001).filter(
        "account_number IN ('ACCT-00011345', 'ACCT-00080001')"
    )
    assert collect_sorted_rows(holders_df, "customer_contact_no", "zipcode") == [
        ("+1-555-1234", "21346"),
        ("+1-555-3100", "10002"),
    ]


def test_seeding_resumes_after_failure_and_preserves_existing_products(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append_rows(
        PRODUCTS, literal_rows(spark, PRODUCTS.schema, [(101, "Ours")])
    )
    with fail_before_append(ACCOUNTS):
        seed_warehouse(warehouse, 30)
    assert seed_warehouse(warehouse, 30) == 30
    assert seed_warehouse(warehouse, 40) == 40

    assert [row[:2] for row in read_stored_rows(tmp_path, PRODUCTS)][:2] == [
        (101, "Ours"),
        (102, "Preferred"),
    ]
    holder_ids = sorted(
        row["customer_id"] for row in read_table_rows(str(tmp_path), ACCOUNTS)
    )
    assert holder_ids == [row[0] for row in read_stored_rows(tmp_path, CUSTOMERS)]


def test_seeding_rejects_duplicate_account_numbers_before_writing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    seed_warehouse(warehouse, 5)
    with pytest.raises(ConstraintViolation, match="account_number"):
        seed_warehouse(warehouse, 5, replace(DEFAULT_GENERATION_CONFIG, seed=1))
    assert len(read_stored_rows(tmp_path, CUSTOMERS)) == 5


def test_per_account_rows_match_generation_rules(spark, awkward):
    accounts = {
        row["account_id"]: row
        for row in read_accounts_with_customer(awkward)
        if row["account_number"] is not None
    }
    rows = populate_transactions_per_account(spark, awkward).collect()
    assert sort_rows((row.account_id, row.n) for row in rows) == [
        (key, n)
        for key, account in accounts.items()
        for n in range(1, 6 + text_hash(account["account_number"]) % 11)
    ]
    assert len({row.trnx_id for row in rows}) == len(rows)
    descriptions = read_merchant_descriptions(awkward)
    for row in rows:
        assert_matches_generation_rules(
            row, accounts[row.account_id], descriptions, block_of_account=True
        )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_fixed_volume_rows_match_generation_rules_with_uniform_independent_amounts(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    accounts = read_accounts_with_customer(source)
    descriptions = read_merchant_descriptions(source)
    rows = populate_transactions_fixed_volume(spark, source).collect()
    assert sorted(row.n for row in rows) == list(
        range(1, len(read_table_rows(source, TRANSACTIONS)) + 1)
    )
    assert len({row.trnx_id for row in rows}) == len(rows)
    for row in rows:
        assert_matches_generation_rules(
            row,
            accounts[17 * row.n % len(accounts)],
            descriptions,
            block_of_account=False,
        )

    samples = np.array(
        [((row.trnx_amt - 10) / 1490, row.previous_balance / 3000) for row in rows],
        dtype=float,
    ).T
    assert (
        np.abs(np.sort(samples) - np.linspace(0, 1, len(rows))).max()
        < 2 / len(rows) ** 0.5
    )
    assert abs(np.corrcoef(samples)[0, 1]) < 4 / len(rows) ** 0.5


@pytest.mark.parametrize(
    ("accounts", "total"), [(1, 700), (3, 2000), (34, 100), (50, 20), (5, 0), (0, 5)]
)
def test_stride_assignment_handles_any_account_count(spark, accounts, total):
    accounts_df = spark.range(accounts).selectExpr(
        "id AS account_id", "'n' AS account_number", "1 AS product_code"
    )
    expected = [(n, 17 * n % accounts) for n in range(1, total + 1) if accounts]
    assert (
        collect_sorted_rows(
            generate_slots_by_stride(accounts_df, total), "n", "account_id"
        )
        == expected
    )


def test_distributions_for_30_000_accounts_and_800_000_transactions(spark):
    accounts_df = generate_account_holders(spark, 30_000)
    assert collect_sorted_rows(accounts_df.groupBy("product_code").count()) == [
        (101, 12_000),
        (102, 7500),
        (103, 3900),
        (104, 6600),
    ]

    transactions_df = populate_transaction_columns(
        generate_slots_by_stride(accounts_df, 800_000), standard_merchants(spark)
    )
    assert collect_sorted_rows(
        transactions_df.groupBy("status").agg(count("*"), F.sum("fees"))
    ) == [
        ("APPROVED", 640_000, 0),
        ("CHARGEBACK_PROCESSED", 32_000, 1_248_000),
        ("DECLINED", 112_000, 1_248_000),
        ("DUPLICATE_BATCH", 16_000, 624_000),
    ]
    per_account_df = transactions_df.groupBy("account_id").agg(count("*").alias("size"))
    assert collect_sorted_rows(per_account_df.groupBy("size").count()) == [
        (26, 10_000),
        (27, 20_000),
    ]


def test_batches_continue_id_sequence_and_are_idempotent(spark, awkward, tmp_path):
    add_file(tmp_path, TRANSACTIONS, [{"id": 2**33}])
    first_batch = collect_sorted_rows(
        populate_transactions_per_account(spark, awkward, str(tmp_path))
    )
    populate_transactions_fixed_volume(spark, awkward, str(tmp_path), transactions=60)
    second_batch = collect_sorted_rows(
        populate_transactions_fixed_volume(
            spark, awkward, str(tmp_path), transactions=100
        )
    )
    assert (
        collect_sorted_rows(
            populate_transactions_per_account(spark, awkward, str(tmp_path))
        )
        == first_batch
    )

    stored_rows = read_stored_rows(tmp_path, TRANSACTIONS)
    assert [row[0] - 2**33 for row in stored_rows] == list(
        range(len(first_batch) + 101)
    )
    assert sort_rows(row[1:] for row in stored_rows[1:]) == sort_rows(
        row[1:] for row in first_batch + second_batch
    )


def test_build_recovers_from_partial_write_without_id_gaps(spark, tmp_path):
    def run_build():
        return collect_sorted_rows(
            build_warehouse(
                spark, "unused", str(tmp_path), customers=60, transactions=900
            )
        )

    totals = run_build()
    fact_rows = read_stored_rows(tmp_path, TRANSACTIONS)
    max(
        tmp_path.glob("fact_transactions.parquet/*/part-*"),
        key=lambda path: path.stat().st_size,
    ).unlink()
    assert len(read_stored_rows(tmp_path, TRANSACTIONS)) < len(fact_rows)

    assert run_build() == totals
    assert read_stored_rows(tmp_path, TRANSACTIONS) == fact_rows
    assert [row[0] for row in fact_rows] == list(range(1, len(fact_rows) + 1))
    assert collect_sorted_rows(baseline_spend(spark, str(tmp_path)), "category") == [
        ("other",),
        ("shopping",),
        ("travel",),
    ]
