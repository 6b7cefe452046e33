"""Tests for the offer business case, using hand-calculated results on a small portfolio, and for holdout sampling."""

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from cardfolio.model import CUSTOMERS, INPUT_TABLES
from cardfolio.plans.customers.rfm import rfm_metrics, rfm_scores, value_segments
from cardfolio.plans.offer.baseline import heavy_spenders
from cardfolio.plans.offer.cannibalization import (
    cashback_cannibalization,
    portfolio_report,
)
from cardfolio.plans.offer.holdout import (
    assign_arms,
    measured_offer_uplift,
    offer_holdout_sample,
)
from cardfolio.plans.offer.trial import settle_offer_cashback
from cardfolio.plans.portfolio import Assumptions
from cardfolio.sources.tables import literal_rows, read_table
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    sql_rows,
    fail_before_publish,
    read_stored_rows,
    write_source,
)

YEAR_END = Assumptions(as_of=date(2025, 12, 31))

# Account, merchant, date, amount and status. Customer c1 owns both a1 and a7.
TRANSACTIONS = [
    ("a1", "9135", "2025-12-31", "1000.00", "APPROVED"),
    ("a7", "9148", "2025-11-15", "500.50", "APPROVED"),
    ("a1", "9144", "2025-10-01", "100.00", "APPROVED"),
    ("a2", "9135", "2025-12-01", "300.00", "APPROVED"),
    ("a2", "9148", "2025-06-01", "200.00", "APPROVED"),
    ("a3", "9135", "2025-07-01", "100.00", "APPROVED"),
    ("a3", "9148", "2025-08-01", "900.00", "DECLINED"),
    ("a4", "9148", "2025-07-01", "100.00", "APPROVED"),
    ("a5", "9135", "2025-01-01", "50.00", "APPROVED"),
    ("a5", "9135", "2024-12-31", "700.00", "APPROVED"),
    ("a6", "9135", "2025-05-05", "400.00", "CHARGEBACK_PROCESSED"),
    ("a6", "9135", "2025-05-05", "400.00", "DUPLICATE_BATCH"),
    ("a2", "9135", "2026-01-01", "800.00", "APPROVED"),
    (None, "9135", "2025-03-03", "60.00", "APPROVED"),
]


@pytest.fixture(scope="module")
def by_hand(tmp_path_factory):
    columns = ("account_id", "merchant_code", "trnx_date", "trnx_amt", "status")
    categories = {"9135": "shopping", "9148": "travel", "9144": "other"}
    return write_source(
        tmp_path_factory.mktemp("by_hand"),
        dim_products=[{"product_code": 101, "cashback_pct": "1.50"}],
        dim_merchants=[
            {"merchant_code": code, "category": category}
            for code, category in categories.items()
        ],
        dim_customers=[{"customer_id": f"c{i}"} for i in range(1, 7)],
        dim_accounts=[
            {"account_id": f"a{i}", "customer_id": f"c{i if i < 7 else 1}"}
            for i in range(1, 8)
        ],
        fact_transactions=[
            {"id": i, "product_code": 101, "fees": "10.00", **dict(zip(columns, row))}
            for i, row in enumerate(TRANSACTIONS)
        ],
    )


def collect_as_text(df, *columns):
    return [" ".join(map(str, row)) for row in collect_sorted_rows(df, *columns)]


def test_rfm_metrics_scores_and_segments(spark, by_hand):
    assert collect_as_text(rfm_metrics(spark, by_hand, YEAR_END).drop("last_date")) == [
        "c1 0 3 1600.50",
        "c2 30 2 500.00",
        "c3 183 1 100.00",
        "c4 183 1 100.00",
        "c5 364 1 50.00",
    ]
    codes = collect_as_text(
        rfm_scores(spark, by_hand, YEAR_END), "customer_id", "rfm_code"
    )
    assert codes == ["c1 555", "c2 444", "c3 212", "c4 212", "c5 111"]
    segments = collect_as_text(value_segments(spark, by_hand, YEAR_END))
    assert segments == [
        "c1 15 HIGH",
        "c2 12 HIGH",
        "c3 5 LOW",
        "c4 5 LOW",
        "c5 3 LOW",
        "c6 None INACTIVE",
    ]


def test_cannibalization_rounds_half_cents_away_from_zero(spark, by_hand):
    assert collect_as_text(cashback_cannibalization(spark, by_hand, YEAR_END)) == [
        "shopping HIGH 2 2 1300.00 1 1000.00 39.00 30.00",
        "shopping LOW 2 2 150.00 0 0.00 4.50 0.00",
        "travel HIGH 2 2 700.50 1 500.50 21.02 15.02",
        "travel LOW 1 1 100.00 0 0.00 3.00 0.00",
    ]


def test_cannibalization_uses_custom_assumptions(spark, by_hand):
    assumptions = replace(
        YEAR_END,
        rate_pct=Decimal("2.5"),
        categories=("travel",),
        months=6,
        bins=2,
        high_value_score=6,
    )
    assert collect_as_text(cashback_cannibalization(spark, by_hand, assumptions)) == [
        "travel HIGH 1 1 500.50 1 500.50 12.51 12.51",
        "travel LOW 1 1 100.00 0 0.00 2.50 0.00",
    ]


@pytest.mark.parametrize(
    "choice", [{"rate_pct": 2.5}, {"categories": ()}, {"months": 0}, {"bins": 1}]
)
def test_invalid_assumptions_are_rejected(choice):
    with pytest.raises((TypeError, ValueError)):
        Assumptions(**choice)


def test_interchange_counts_as_revenue(spark, by_hand):
    report_df = portfolio_report(
        spark, by_hand, replace(YEAR_END, interchange_pct=Decimal(2))
    )
    assert collect_as_text(report_df.filter("is_total").drop("cannibalized_share")) == [
        "True None 2350.50 2250.50 127.01 35.26 67.52 45.02"
    ]


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_holdout_samples_ten_percent_per_stratum_regardless_of_partitioning(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    assignments = collect_sorted_rows(offer_holdout_sample(spark, source))
    scores = dict(
        collect_sorted_rows(heavy_spenders(spark, source), "customer_id", "score")
    )
    assert [row[0] for row in assignments] == [
        row[0] for row in read_stored_rows(source, CUSTOMERS)
    ]
    assert all(
        stratum == scores.get(customer, 0) for customer, stratum, _ in assignments
    )

    stratum_sizes = Counter(stratum for _, stratum, _ in assignments)
    control_counts = Counter(
        stratum for _, stratum, arm in assignments if arm == "control"
    )
    assert control_counts == Counter(
        {stratum: size // 10 for stratum, size in stratum_sizes.items()}
    )

    repartitioned_tables = {
        table.name: read_table(spark, source, table).repartition(5)
        for table in INPUT_TABLES
    }
    assert (
        collect_sorted_rows(offer_holdout_sample(spark, repartitioned_tables))
        == assignments
    )


def test_arm_assignment_is_uniform_across_ids_and_depends_on_seed(spark):
    customers_df = spark.range(20_000).selectExpr(
        "format_string('%05d', id) AS customer_id", "0 AS stratum"
    )
    first_sample, second_sample = (
        {
            int(row.customer_id)
            for row in assign_arms(customers_df, 1, 10, seed)
            .filter("arm = 'control'")
            .collect()
        }
        for seed in (1, 2)
    )
    assert all(
        150 < count < 250
        for count in Counter(
            customer_id // 2000 for customer_id in first_sample
        ).values()
    )
    assert 150 < len(first_sample & second_sample) < 250


def test_uplift_includes_all_assigned_customers(spark, awkward, tmp_path):
    customer_ids = [row[0] for row in read_stored_rows(awkward, CUSTOMERS)]
    assignments = [
        (key, i % 2, "control" if i % 3 else "offer")
        for i, key in enumerate(customer_ids)
    ]
    path = str(tmp_path / "assignments")
    schema = "customer_id string, stratum int, arm string"
    literal_rows(spark, schema, [*assignments, ("gone", 2, "offer")]).write.parquet(
        path
    )
    query = "SELECT customer_id, sum(amount) FROM eligible WHERE as_of - trnx_date < 90 GROUP BY 1"
    spend = dict(sql_rows(awkward, query))

    *two_arm_strata, offer_only_stratum = collect_sorted_rows(
        measured_offer_uplift(spark, awkward, path)
    )
    assert offer_only_stratum == (2, 1, 0.0, 0, None, None, None, None)
    for stratum, *metrics in two_arm_strata:
        offer, control = (
            np.array(
                [
                    spend.get(key, 0)
                    for key, *group in assignments
                    if group == [stratum, arm]
                ],
                dtype=float,
            )
            for arm in ("offer", "control")
        )
        std_error = (
            offer.var(ddof=1) / len(offer) + control.var(ddof=1) / len(control)
        ) ** 0.5
        expected_stats = [
            len(offer),
            offer.mean(),
            len(control),
            control.mean(),
            offer.mean() - control.mean(),
        ]
        assert metrics == pytest.approx([*expected_stats, std_error, 2.8 * std_error])


def test_persisted_holdout_is_measured_from_assignment_date(spark, awkward, tmp_path):
    offer_holdout_sample(
        spark,
        awkward,
        str(tmp_path),
        control_pct=50,
        assume=Assumptions(as_of=date(2023, 6, 30)),
    )
    strata = (
        measured_offer_uplift(spark, awkward, f"{tmp_path}/offer_assignments")
        .fillna(0)
        .collect()
    )
    spend = sum(
        row.offer_customers * row.offer_spend
        + row.control_customers * row.control_spend
        for row in strata
    )
    [(expected,)] = sql_rows(
        awkward, "SELECT sum(amount) FROM eligible WHERE trnx_date > '2023-06-30'"
    )
    assert spend == pytest.approx(float(expected), abs=0.01)


def test_incremental_settlement_pays_each_month_exactly_once_after_failure(
    spark, awkward, tmp_path
):
    initial_rows = collect_sorted_rows(
        settle_offer_cashback(spark, awkward, str(tmp_path), through=date(2023, 2, 10))
    )
    assert max(row[1] for row in initial_rows) == date(2023, 2, 1)
    with fail_before_publish("cashback_ledger"):
        settle_offer_cashback(spark, awkward, str(tmp_path))
    for _ in range(2):
        ledger_df = settle_offer_cashback(spark, awkward, str(tmp_path))
        assert_matches_sql(ledger_df, "settle_offer_cashback", awkward)
    assert set(initial_rows) < set(collect_sorted_rows(ledger_df))


def test_uplift_is_within_sampling_error_without_an_offer(spark, large):
    strata = measured_offer_uplift(spark, large).collect()
    assert sum(row.offer_customers + row.control_customers for row in strata) == 5000
    assert len(strata) == 6 and all(
        abs(row.uplift) < 4 * row.std_error for row in strata
    )
