"""Check the main reports' fact table access: column pruning, predicate pushdown, single scans and skew handling."""

import re

import pytest

from cardfolio.jobs import JOBS
from cardfolio.session import temporary_settings
from tests.support import physical_plan


def final_plan(df):
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


def fact_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if re.search(r"FileScan parquet \[[^\]]*\bstatus#", line)
    ]


def test_fact_scan_prunes_columns_and_pushes_down_filters(spark, medium):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        [scan] = fact_scans(final_plan(JOBS["rfm_metrics"](spark, medium)))
    assert (
        "ReadSchema: struct<account_id:string,trnx_amt:decimal(10,2),trnx_date:date,status:string>"
        in scan
    )
    assert (
        "EqualTo(status,APPROVED)" in scan
        and "GreaterThan(trnx_date,2025-01-24)" in scan
    )


@pytest.mark.parametrize(
    "job",
    [
        "baseline_spend",
        "ticket_percentiles",
        "dormant_accounts",
        "demographic_spend_cube",
    ],
)
def test_fact_table_is_scanned_once(spark, medium, no_broadcast, job):
    assert len(fact_scans(final_plan(JOBS[job](spark, medium)))) == 1


def test_transactions_are_partially_aggregated_by_account_before_first_shuffle(
    spark, medium, no_broadcast
):
    plan = final_plan(JOBS["rfm_metrics"](spark, medium))
    first_stage = plan[: plan.index(fact_scans(plan)[0])].rpartition("Exchange")[2]
    assert re.search(
        r"HashAggregate\(keys=\[account_id#\d+\], functions=\[partial_", first_stage
    )


@pytest.mark.parametrize(
    "job",
    [
        "enrich_transactions",
        "categorize_trailing_spend",
        "audit_transaction_consistency",
    ],
)
def test_unaggregated_transactions_join_accounts_on_salted_key(
    spark, large, no_broadcast, job
):
    assert re.search(
        r"Join \[account_id#\d+, _salt#", physical_plan(JOBS[job](spark, large))
    )


def test_top_spenders_uses_partial_window_group_limit(spark, medium):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        physical_plan(JOBS["top_spenders_per_state"](spark, medium)),
    )
