"""Test models for holdout accuracy, absence of data leakage, reproducibility and persistence."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, when

from cardfolio.check_sql import build_check_sql
from cardfolio.model import CUSTOMERS, INPUT_TABLES, MERCHANTS
from cardfolio.operators.regression import LinearModel
from cardfolio.plans.models.anomalies import unusual_transactions
from cardfolio.plans.models.chargebacks import chargeback_risk
from cardfolio.plans.models.clusters import ClusterModel, fit_clusters, rfm_clusters
from cardfolio.plans.models.customer_outlook import (
    customer_baseline_forecast,
    lapse_risk,
)
from cardfolio.plans.models.daily_forecast import daily_baseline_forecast
from cardfolio.plans.models.persistence import spend_tier_persistence
from cardfolio.plans.models.recommendations import merchant_recommendations
from cardfolio.plans.models.targeting import offer_targeting_model
from cardfolio.plans.models.uplift import (
    incremental_spend_estimate,
    estimate_matched_difference,
)
from cardfolio.sources.tables import literal_rows, read_table
from cardfolio.sources.versions import VersionedFolder
from tests.support import (
    sort_rows,
    collect_sorted_rows,
    run_sql,
    sql_rows,
    read_table_rows,
    write_source,
)

ACTIVE_AT_CUTOFF = "FROM owned GROUP BY customer_id HAVING bool_or(as_of - trnx_date BETWEEN 90 AND 454)"


def area_under_roc(scores, labels):
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def with_perturbed_future(spark, source, holdout_days, **overrides):
    """Return repartitioned inputs with transaction columns overridden and closures nulled in the holdout period."""
    tables = {
        table.name: read_table(spark, source, table).repartition(3)
        for table in INPUT_TABLES
    }
    cutoff = sql_rows(source, "SELECT as_of FROM reporting")[0][0] - timedelta(
        holdout_days
    )
    is_past = col("trnx_date") <= cutoff
    tables["fact_transactions"] = tables["fact_transactions"].withColumns(
        {
            name: when(is_past, col(name)).otherwise(expr(sql))
            for name, sql in overrides.items()
        }
    )
    end_date = col("account_end_date")
    tables["dim_accounts"] = tables["dim_accounts"].withColumn(
        "account_end_date", when(end_date <= cutoff, end_date)
    )
    return tables


def assert_no_future_leakage(spark, source, job, result, holdout_days, *columns):
    perturbed_df = job(
        spark, with_perturbed_future(spark, source, holdout_days, status="'DECLINED'")
    )
    assert collect_sorted_rows(perturbed_df, *columns) == collect_sorted_rows(
        result, *columns
    )


def test_lapse_risk(spark, large, tmp_path):
    result = lapse_risk(spark, large, str(tmp_path))
    expected = sql_rows(
        large, f"SELECT customer_id, min(as_of - trnx_date) >= 90 {ACTIVE_AT_CUTOFF}"
    )
    assert collect_sorted_rows(result, "customer_id", "lapsed") == sort_rows(expected)

    pdf = result.toPandas()
    assert area_under_roc(pdf.lapse_probability, pdf.lapsed) > 0.78
    assert pdf.lapse_probability.mean() == pytest.approx(pdf.lapsed.mean(), abs=0.04)
    model_path = VersionedFolder(spark, f"{tmp_path}/lapse_model").current()
    assert LinearModel.load(spark, model_path).weights["open_share"] < 0
    assert_no_future_leakage(
        spark, large, lapse_risk, result, 90, "customer_id", "lapse_probability"
    )


def test_customer_forecast(spark, large):
    result = customer_baseline_forecast(spark, large)
    holdout_spend = "coalesce(sum(amount) FILTER (as_of - trnx_date < 90 AND category IN ('shopping', 'travel')), 0)"
    expected = sql_rows(
        large, f"SELECT customer_id, {holdout_spend} {ACTIVE_AT_CUTOFF}"
    )
    assert collect_sorted_rows(result, "customer_id", "actual_spend") == sort_rows(
        expected
    )

    pdf = result.toPandas().astype({"actual_spend": float})
    assert pdf.predicted_spend.rank().corr(pdf.actual_spend.rank()) > 0.45
    assert pdf.predicted_spend.sum() == pytest.approx(pdf.actual_spend.sum(), rel=0.1)
    assert_no_future_leakage(
        spark,
        large,
        customer_baseline_forecast,
        result,
        90,
        "customer_id",
        "predicted_spend",
    )


def test_daily_forecast(spark, large):
    result = daily_baseline_forecast(spark, large)
    daily_sql = "SELECT category, trnx_date, sum(amount) FROM eligible WHERE as_of - trnx_date < 28 GROUP BY ALL"
    actual = {
        (category, day): spend for category, day, spend in sql_rows(large, daily_sql)
    }
    mean_sql = "SELECT category, sum(amount) / 28 FROM eligible WHERE as_of - trnx_date BETWEEN 28 AND 55 GROUP BY ALL"
    baseline = dict(sql_rows(large, mean_sql))

    rows = collect_sorted_rows(result)
    assert len(rows) == 56 and all(
        spend == actual.get((category, day), 0) for category, day, spend, _ in rows
    )
    error = sum(abs(float(spend) - predicted) for _, _, spend, predicted in rows)
    assert error < 0.75 * sum(
        abs(float(spend) - baseline[category]) for category, _, spend, _ in rows
    )
    forecast_columns = ("category", "trnx_date", "predicted_spend")
    assert_no_future_leakage(
        spark, large, daily_baseline_forecast, result, 28, *forecast_columns
    )


def test_chargeback_risk(spark, large, tmp_path):
    result = chargeback_risk(spark, large, str(tmp_path))
    query = """
        SELECT id, status <> 'APPROVED' FROM fact_transactions
        WHERE status IN ('APPROVED', 'CHARGEBACK_PROCESSED') AND trnx_date > (SELECT as_of - 90 FROM reporting)
    """
    assert collect_sorted_rows(result, "id", "is_chargeback") == sort_rows(
        sql_rows(large, query)
    )

    pdf = result.toPandas()
    assert area_under_roc(pdf.risk, pdf.is_chargeback) > 0.78
    assert pdf.risk.sum() == pytest.approx(pdf.is_chargeback.sum(), rel=0.15)
    model_path = VersionedFolder(spark, f"{tmp_path}/chargeback_model").current()
    assert (
        LinearModel.load(spark, f"{model_path}/coefficients").weights["log_amount"] > 0
    )

    flipped_status = "decode(status, 'APPROVED', 'CHARGEBACK_PROCESSED', 'CHARGEBACK_PROCESSED', 'APPROVED')"
    perturbed_df = chargeback_risk(
        spark, with_perturbed_future(spark, large, 90, status=flipped_status)
    )
    assert collect_sorted_rows(perturbed_df, "id", "risk") == collect_sorted_rows(
        result, "id", "risk"
    )


@pytest.mark.parametrize(
    "job",
    [lapse_risk, customer_baseline_forecast, daily_baseline_forecast, chargeback_risk],
)
def test_predictions_stay_finite_on_extreme_and_missing_values(spark, awkward, job):
    predictions = np.array(
        [row[-1] for row in job(spark, awkward).collect()], dtype=float
    )
    upper_bound = 1 if job in (lapse_risk, chargeback_risk) else np.finfo(float).max
    assert (
        len(predictions) and ((predictions >= 0) & (predictions <= upper_bound)).all()
    )


def get_codes_by_customer(source, condition):
    query = f"""
        SELECT customer_id, list(DISTINCT merchant_code) FROM owned SEMI JOIN dim_merchants USING (merchant_code)
        WHERE {condition} GROUP BY 1
    """
    return {customer: set(codes) for customer, codes in sql_rows(source, query)}


def validate_recommendations(result, source):
    history = get_codes_by_customer(source, "as_of - trnx_date >= 90")
    known_codes = {row["merchant_code"] for row in read_table_rows(source, MERCHANTS)}
    recommendations = {customer: [] for customer in history}
    for customer, rank, code, score in collect_sorted_rows(result):
        assert rank == len(recommendations[customer]) + 1 and np.isfinite(score)
        assert all(
            code != prev_code and score <= prev_score
            for prev_code, prev_score in recommendations[customer]
        )
        assert code in known_codes - history[customer]
        recommendations[customer].append((code, score))
    assert all(
        len(recommendations[customer]) == min(3, len(known_codes - used))
        for customer, used in history.items()
    )
    return {
        customer: [code for code, _ in scored_codes]
        for customer, scored_codes in recommendations.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, large):
    result = merchant_recommendations(spark, large)
    history = get_codes_by_customer(large, "as_of - trnx_date >= 90")
    holdout = get_codes_by_customer(large, "as_of - trnx_date < 90")
    popular = (
        pd.Series([code for codes in history.values() for code in codes])
        .value_counts()
        .index
    )

    def count_hits(recommendations):
        return sum(
            code in holdout.get(customer, ())
            for customer, codes in recommendations.items()
            for code in codes
        )

    baseline = {
        customer: [code for code in popular if code not in used][:3]
        for customer, used in history.items()
    }
    assert count_hits(validate_recommendations(result, large)) > 1.15 * count_hits(
        baseline
    )
    assert_no_future_leakage(spark, large, merchant_recommendations, result, 90)


def test_recommends_up_to_three_unused_merchants_per_customer(spark, awkward):
    recommendations = validate_recommendations(
        merchant_recommendations(spark, awkward), awkward
    )
    assert {len(codes) for codes in recommendations.values()} >= {1, 3}


def test_cooccurring_merchant_ranks_first_among_1000_codes(spark, tmp_path):
    # In each of 500 groups, five customers use both merchant codes and a sixth uses only the first.
    baskets = list(enumerate(["ab"] * 5 + ["a"]))
    pairs = [
        (f"{group}-{n}", f"{group}{code}")
        for group in range(500)
        for n, basket in baskets
        for code in basket
    ]
    facts = [
        {"account_id": key, "merchant_code": code, "trnx_date": "2025-01-01"}
        for key, code in pairs
    ]
    source = write_source(
        tmp_path,
        dim_merchants=[{"merchant_code": code} for code in {code for _, code in pairs}],
        dim_customers=[{"customer_id": key} for key in dict(pairs)],
        dim_accounts=[{"account_id": key, "customer_id": key} for key in dict(pairs)],
        fact_transactions=[
            row | {"id": n, "status": "APPROVED"}
            for n, row in enumerate([*facts, {"trnx_date": "2025-12-01"}])
        ],
    )
    recommendations = validate_recommendations(
        merchant_recommendations(spark, source), source
    )
    assert [recommendations[f"{group}-5"][0] for group in range(500)] == [
        f"{group}b" for group in range(500)
    ]


def trial_outcomes(source):
    query = f"""
        WITH {build_check_sql("trial_purchases.cte")}
        SELECT customer_id, members.arm, coalesce(sum(amount), 0), stratum
        FROM members LEFT JOIN purchases USING (customer_id) GROUP BY ALL
    """
    return sort_rows(run_sql(source, query)[1])


def test_targeting_model_predicts_both_arms(spark, large, tmp_path):
    result = offer_targeting_model(spark, large, str(tmp_path))
    outcomes = trial_outcomes(large)
    assert collect_sorted_rows(result, "customer_id", "arm", "actual_spend") == [
        row[:3] for row in outcomes
    ]

    pdf = result.toPandas().astype({"actual_spend": float})
    pdf = pdf[pdf.customer_id.isin([row[0] for row in outcomes if row[3] in range(6)])]
    for arm, prediction_col in (("offer", "spend_with"), ("control", "spend_without")):
        arm_pdf = pdf[pdf.arm == arm]
        assert arm_pdf[prediction_col].sum() == pytest.approx(
            arm_pdf.actual_spend.sum(), rel=0.15
        )
        assert arm_pdf[prediction_col].rank().corr(arm_pdf.actual_spend.rank()) > 0.55

    predicted_lift = pdf.spend_with / pdf.spend_without
    totals = pdf.groupby([predicted_lift > predicted_lift.median(), "arm"])[
        ["actual_spend", "spend_without"]
    ].sum()
    spend_ratios = (totals.actual_spend / totals.spend_without).unstack()
    assert (spend_ratios.offer / spend_ratios.control).diff().iloc[1] > 0.1
    model_path = VersionedFolder(spark, f"{tmp_path}/targeting_model").current()
    assert LinearModel.load(spark, f"{model_path}/fold_0").weights["offered_effect"] > 0


def test_targeting_predictions_are_finite_on_edge_cases_and_have_no_target_leakage(
    spark, awkward
):
    result = offer_targeting_model(spark, awkward)
    assert collect_sorted_rows(result, "customer_id", "arm", "actual_spend") == [
        row[:3] for row in trial_outcomes(awkward)
    ]
    assert all(
        0 < value < np.inf for row in collect_sorted_rows(result) for value in row[3:]
    )

    top_spender = result.orderBy(desc("actual_spend")).first()
    tables = {table.name: read_table(spark, awkward, table) for table in INPUT_TABLES}
    accounts_df = tables["dim_accounts"].where(
        col("customer_id") == top_spender.customer_id
    )
    tables["offer_transactions"] = tables["offer_transactions"].join(
        accounts_df, "account_id", "left_anti"
    )
    perturbed_df = offer_targeting_model(spark, tables).where(
        col("customer_id") == top_spender.customer_id
    )
    assert collect_sorted_rows(perturbed_df) == [
        (*top_spender[:2], 0, *top_spender[3:])
    ]


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_clusters_are_compact_ordered_reproducible_and_persisted(
    spark, request, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    result = rfm_clusters(spark, source, str(tmp_path))
    pdf = result.toPandas().astype({"monetary": float})
    features = pd.concat(
        [pdf.recency, np.log(pdf.frequency), np.log1p(pdf.monetary.clip(0))], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(pdf.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse < 0.26 * (features**2).to_numpy().sum()
    assert list(pdf.groupby("cluster").monetary.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
        5,
    ]

    model = ClusterModel.load(
        spark, VersionedFolder(spark, f"{tmp_path}/cluster_model").current()
    )
    assert result.where(model.cluster() != col("cluster")).isEmpty()
    assert collect_sorted_rows(
        rfm_clusters(spark, with_perturbed_future(spark, source, 0))
    ) == collect_sorted_rows(result)


@pytest.mark.parametrize(
    ("spends", "clusters"),
    [([], []), ([5, 5], [1, 1]), ([90, -4, 0, 90], [2, 1, 1, 2])],
)
def test_fewer_distinct_points_than_clusters(spark, spends, clusters):
    schema = "customer_id int, recency int, frequency bigint, monetary decimal(20,2)"
    metrics_df = literal_rows(
        spark,
        schema,
        [(customer_id, 3, 7, spend) for customer_id, spend in enumerate(spends)],
    )
    result = metrics_df.select(
        "customer_id", fit_clusters(metrics_df, 5, seed=1).cluster()
    )
    assert collect_sorted_rows(result) == list(enumerate(clusters))


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_tier_projection_equals_transition_matrix_powers(spark, request, tables):
    source = request.getfixturevalue(tables)
    query = """
        SELECT customer_id, 12 - date_diff('month', trnx_date, as_of) AS month,
               1 + 5 * (rank() OVER (PARTITION BY month ORDER BY sum(amount)) - 1) // count(*) OVER (PARTITION BY month)
        FROM owned WHERE month BETWEEN 0 AND 11 GROUP BY 1, 2 HAVING sum(amount) > 0
    """
    tiers = {
        (customer, month): tier for customer, month, tier in sql_rows(source, query)
    }
    transitions = np.zeros((6, 6))
    for customer in (row["customer_id"] for row in read_table_rows(source, CUSTOMERS)):
        for month in range(11):
            transitions[
                tiers.get((customer, month), 0), tiers.get((customer, month + 1), 0)
            ] += 1
    transitions += np.diag(transitions.sum(axis=1) == 0)
    powers = [
        np.linalg.matrix_power(transitions / transitions.sum(axis=1, keepdims=True), n)
        for n in range(1, 13)
    ]

    rows = collect_sorted_rows(spend_tier_persistence(spark, source))
    assert [row[:3] for row in rows] == [
        (n + 1, from_tier, to_tier) for n, from_tier, to_tier in np.ndindex(12, 6, 6)
    ]
    assert [row[3] for row in rows] == pytest.approx(np.ravel(powers), abs=1e-12)


def test_matching_recovers_known_effect_despite_confounding(spark, tmp_path):
    # The high-cashback card increases spend by 30 for every holder. High spenders hold it far more often,
    # so a naive comparison would overstate the effect.
    customers, accounts, facts = [], [], []
    for n in range(400):
        is_high_spender = n < 100
        is_high_rate = (n % 5 != 0) == is_high_spender
        baseline_spend = 1000 if is_high_spender else 100
        customers.append({"customer_id": f"c{n}", "customer_age": 40})
        accounts.append(
            {
                "account_id": f"a{n}",
                "customer_id": f"c{n}",
                "product_code": 2 if is_high_rate else 1,
            }
        )
        spend_by_date = {
            f"2024-06-0{day + 1}": baseline_spend for day in range(1 + is_high_spender)
        }
        spend_by_date["2025-12-01"] = baseline_spend + 30 * is_high_rate + n % 3
        for day, amount in spend_by_date.items():
            facts.append(
                {
                    "account_id": f"a{n}",
                    "trnx_date": day,
                    "trnx_amt": str(amount),
                    "id": len(facts),
                }
            )
    source = write_source(
        tmp_path,
        dim_products=[
            {"product_code": 1, "cashback_pct": "1.00"},
            {"product_code": 2, "cashback_pct": "4.00"},
        ],
        dim_merchants=[{"merchant_code": "m", "category": "travel"}],
        dim_customers=customers,
        dim_accounts=accounts,
        fact_transactions=[
            row | {"merchant_code": "m", "status": "APPROVED"} for row in facts
        ],
    )
    estimates = incremental_spend_estimate(spark, source).orderBy("segment").collect()
    assert [row[:5] for row in estimates] == [
        ("HIGH", 80, 20, 0, 3.0),
        ("LOW", 60, 240, 0, 3.0),
    ]
    for row in estimates:
        assert (
            row.extra_spend == pytest.approx(30, abs=3 * row.std_error)
            and row.std_error < 0.3
        )
        assert (
            row.extra_spend_per_point == pytest.approx(10, abs=0.3)
            and row.is_significant
        )


def test_matching_uses_pooled_variance_for_single_customer_group(spark):
    schema = "segment string, spend_band int, age_band string, several_accounts boolean, rate int, outcome int"
    rows = [
        ("LOW", 1, "a", False, rate, outcome)
        for rate, outcome in [(4, 50), (1, 10), (1, 30)]
    ]
    [row] = estimate_matched_difference(
        literal_rows(spark, schema, rows), col("rate") > 3
    ).collect()
    assert (row.unmatched_customers, row.extra_spend, row.std_error) == (
        0,
        30,
        pytest.approx(300**0.5, abs=1e-4),
    )


def test_matching_accounts_for_every_cardholder_despite_missing_values(spark, awkward):
    query = """
        SELECT count(DISTINCT customer_id)
        FROM dim_accounts JOIN dim_customers USING (customer_id) JOIN dim_products USING (product_code), reporting
        WHERE cashback_pct IS NOT NULL AND coalesce(account_start_date <= as_of - INTERVAL 12 MONTH, true)
          AND coalesce(account_end_date > as_of - INTERVAL 12 MONTH, true)
    """
    estimates = incremental_spend_estimate(spark, awkward).collect()
    assert [(sum(sum(row[1:4]) for row in estimates),)] == sql_rows(awkward, query)
    assert all(
        (row.extra_spend is None) == (row.high_rate_customers == 0) for row in estimates
    )


def test_flags_only_anomalies_relative_to_account_history(
    spark, no_broadcast, tmp_path
):
    def purchase(account, amount, merchant="food", hour=12, zipcode="10001"):
        return {
            "account_id": account,
            "trnx_amt": amount,
            "merchant_code": merchant,
            "trx_timestamp": None if hour is None else datetime(2025, 1, 1, hour),
            "location_zipcode": zipcode,
            "status": "APPROVED",
        }

    anomalous_rows = [
        purchase("modest", "9000.00"),
        purchase("modest", "20.00", merchant="jets", hour=3, zipcode="85001"),
    ]
    normal_rows = [
        *(purchase("modest", f"{15 + n % 10}.00") for n in range(60)),
        *(
            purchase(
                "lavish",
                f"{8000 + 50 * n}.00",
                merchant="jets",
                hour=3,
                zipcode="85001",
            )
            for n in range(40)
        ),
        *(purchase("new", amount) for amount in ("1.00", "1.00", "9000.00")),
        purchase("modest", "22.00", merchant="books"),
        purchase("modest", None, merchant=None, hour=None, zipcode=None),
        purchase(None, "9000.00"),
    ]
    source = write_source(
        tmp_path,
        dim_merchants=[{"merchant_code": code} for code in ("food", "jets", "books")],
        dim_accounts=[
            {"account_id": account} for account in ("modest", "lavish", "new")
        ],
        fact_transactions=[
            row | {"id": row_id}
            for row_id, row in enumerate(anomalous_rows + normal_rows)
        ],
    )
    assert collect_sorted_rows(
        unusual_transactions(spark, source), "id", "reasons"
    ) == [(0, "amount"), (1, "merchant,hours,place")]


def test_flags_extreme_amount_despite_short_history(spark, tmp_path):
    amounts = ["99999999.99"] + ["10.00"] * 9
    purchase = {"account_id": "a", "status": "APPROVED"}
    facts = [
        purchase | {"id": n, "trnx_amt": amount} for n, amount in enumerate(amounts)
    ]
    source = write_source(tmp_path, fact_transactions=facts)
    assert collect_sorted_rows(
        unusual_transactions(spark, source), "id", "reasons"
    ) == [(0, "amount")]


def test_anomaly_rate_is_within_expected_range(spark, large):
    assert 0.001 < unusual_transactions(spark, large).count() / 130_000 < 0.02
