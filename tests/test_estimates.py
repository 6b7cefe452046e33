"""Tests that approximate results stay within their stated error bounds of the exact results."""

import pytest

from cardfolio.plans.estimates.distributions import (
    approx_busiest_keys,
    approx_rfm_cutoffs,
    sampled_baseline_estimate,
)
from cardfolio.plans.estimates.reach import (
    approx_active_customers,
    approx_rolling_reach,
)
from tests.support import collect_sorted_rows, sql_rows, write_source


@pytest.fixture(params=["large", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_are_close(estimated, exact):
    estimated, exact = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(3, 0.05 * count)
        for key, count in exact.items()
    )


def test_active_customers(spark, source):
    query = """
        SELECT 3 - bit_count(grouping(category, month, product_code)), category, month, product_code,
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', trnx_date)::DATE AS month FROM owned)
        GROUP BY ROLLUP (category, month, product_code)
    """
    assert_distinct_counts_are_close(
        approx_active_customers(spark, source).collect(), sql_rows(source, query)
    )


def test_rolling_reach(spark, source):
    query = """
        , used AS (
            SELECT category, trnx_date, account_id FROM fact_transactions JOIN dim_merchants USING (merchant_code)
            WHERE status = 'APPROVED' AND account_id IS NOT NULL AND category IN ('shopping', 'travel')
        )
        SELECT d.category, d.trnx_date, count(*), count(DISTINCT account_id)
        FROM (SELECT DISTINCT category, trnx_date FROM used) d
        JOIN used u ON u.category = d.category AND u.trnx_date BETWEEN d.trnx_date - 29 AND d.trnx_date
        GROUP BY 1, 2
    """
    assert_distinct_counts_are_close(
        approx_rolling_reach(spark, source).collect(), sql_rows(source, query)
    )


def test_rfm_cutoffs(spark, source):
    query = "SELECT min(as_of - trnx_date), count(*), sum(amount) FROM counted GROUP BY customer_id"
    customers = sql_rows(source, query)
    values = dict(zip(("recency", "frequency", "monetary"), zip(*customers)))
    cutoffs = collect_sorted_rows(approx_rfm_cutoffs(spark, source))
    assert [row[:2] for row in cutoffs] == [
        (metric, pct) for metric in sorted(values) for pct in (20, 40, 60, 80)
    ]
    for metric, pct, count, cutoff in cutoffs:
        assert count == len(customers) and cutoff in values[metric]
        assert (
            sum(value < cutoff for value in values[metric])
            <= count * (pct + 1) / 100 + 1
        )
        assert (
            sum(value <= cutoff for value in values[metric])
            >= count * (pct - 1) / 100 - 1
        )


def test_busiest_keys(spark, source):
    query = """
        SELECT name, value, count(*), (SELECT count(*) FROM fact_transactions)
        FROM (UNPIVOT fact_transactions ON account_id, credit_card_number, ip_address, location_zipcode) GROUP BY 1, 2
    """
    estimates = {
        (row.column_name, row.key_value): row
        for row in approx_busiest_keys(spark, source).collect()
    }
    for column, value, count, total_rows in sql_rows(source, query):
        if estimate := estimates.pop((column, value), None):
            assert count >= total_rows / 400 and estimate.total_rows == total_rows
            assert abs(estimate.estimated_rows - count) <= total_rows / 400
        else:
            assert count <= total_rows / 200
    assert not estimates


def test_busiest_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 190 = 0 THEN 'busy' WHEN id % 410 = 1 THEN 'quiet' ELSE string(id) END"
    transactions_df = spark.range(1_000_000).selectExpr(
        "id", f"{key_expr} AS account_id"
    )
    [estimate] = approx_busiest_keys(
        spark, {"fact_transactions": transactions_df}, ["account_id"]
    ).collect()
    assert estimate.key_value == "busy" and estimate.estimated_rows == pytest.approx(
        1_000_000 / 190, abs=400
    )


def test_sampled_baseline(spark, source):
    query = "SELECT category, count(*), sum(amount), sum(amount::DOUBLE ** 2) FROM counted GROUP BY 1 ORDER BY 1"
    estimates = collect_sorted_rows(sampled_baseline_estimate(spark, source))
    exact = sql_rows(source, query)
    assert [row[0] for row in estimates] == [row[0] for row in exact]
    for (_, sample_size, estimate, std_error), (
        _,
        row_count,
        spend,
        sum_of_squares,
    ) in zip(estimates, exact):
        if row_count >= 100:
            assert abs(sample_size - row_count / 10) <= 1.5 * row_count**0.5
            assert abs(estimate - spend) <= 15 * sum_of_squares**0.5
        if row_count >= 1000:
            assert std_error == pytest.approx(3 * sum_of_squares**0.5, rel=0.5)
    assert collect_sorted_rows(sampled_baseline_estimate(spark, source)) == estimates


def test_sampled_baseline_reports_zeros_for_unsampled_category(spark, tmp_path):
    source = write_source(
        tmp_path,
        dim_merchants=[{"merchant_code": "1", "category": "travel"}],
        dim_customers=[{"customer_id": "c"}],
        dim_accounts=[{"account_id": "a", "customer_id": "c"}],
        fact_transactions=[
            {
                "id": 1,
                "account_id": "a",
                "trnx_date": "2025-01-01",
                "status": "APPROVED",
            }
        ],
    )
    assert collect_sorted_rows(
        sampled_baseline_estimate(spark, source, one_in=10_000)
    ) == [("other", 0, 0, 0.0)]
