"""Tests for loaded and quarantined records, recovery after failures, and idempotent reruns."""

import shutil
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from cardfolio.check_sql import build_check_sql
from cardfolio.cli import main
from cardfolio.model import (
    ACCOUNTS,
    CHUNK_LINES,
    CUSTOMERS,
    FEED,
    INPUT_TABLES,
    PRODUCT_BATCH,
    PRODUCTS,
    SIGNUPS,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
)
from cardfolio.plans.loading.batches import (
    append_new_transactions,
    insert_products_if_absent,
    refresh_warehouse,
)
from cardfolio.plans.loading.chunks import (
    DISPLACED_LINES,
    FINISHED_CHUNKS,
    load_csv_chunks,
    read_chunk_records,
)
from cardfolio.plans.loading.refresh_report import refresh_and_report
from cardfolio.plans.loading.signups import onboard_signups
from cardfolio.plans.loading.updates import (
    merge_transaction_updates,
    refresh_monthly_summary,
)
from cardfolio.plans.offer.baseline import baseline_spend
from cardfolio.plans.storage.layout import layout_transactions
from cardfolio.sources.tables import read_table, table_path
from cardfolio.sources.warehouse import quarantine_of
from tests.support import (
    add_file,
    arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    fail_before_append,
    fail_before_publish,
    read_stored_rows,
    read_table_rows,
    write_source,
)


def test_product_insert_preserves_existing_rows_and_is_idempotent(
    spark, awkward, tmp_path
):
    for _ in range(2):
        products_df = insert_products_if_absent(spark, awkward, str(tmp_path))
        assert_matches_sql(products_df, "insert_products_if_absent", awkward)
    quarantined = read_table_rows(str(tmp_path), quarantine_of(PRODUCT_BATCH))
    assert sorted((row["row_seq"], row["reason"]) for row in quarantined) == [
        (1, "null_key"),
        (2, "too_long"),
        (6, "null_key"),
    ]
    assert read_stored_rows(tmp_path, PRODUCTS)[:4] == read_stored_rows(
        awkward, PRODUCTS
    )


def test_transaction_append_writes_all_columns_and_is_idempotent(
    spark, awkward, tmp_path
):
    appended = collect_sorted_rows(
        append_new_transactions(spark, awkward, str(tmp_path)), "id", "feed_seq"
    )
    assert append_new_transactions(spark, awkward, str(tmp_path)).isEmpty()

    messages = {row[0]: row[2:] for row in read_stored_rows(awkward, FEED)}
    expected = read_stored_rows(awkward, TRANSACTIONS) + [
        (key, *messages[feed_seq]) for key, feed_seq in appended
    ]
    assert read_stored_rows(tmp_path, TRANSACTIONS) == expected

    query = f"WITH {build_check_sql('feed_messages.cte')} SELECT feed_seq, outcome FROM screened_messages"
    invalid = sorted(row for row in run_sql(awkward, query)[1] if row[1] != "landed")
    assert (
        sorted(
            (row["feed_seq"], row["reason"])
            for row in read_table_rows(str(tmp_path), quarantine_of(FEED))
        )
        == invalid
    )


def test_resumed_in_place_refresh_matches_uninterrupted_run(spark, awkward, tmp_path):
    uninterrupted_dir = str(tmp_path / "unbroken")
    resumed_dir = shutil.copytree(awkward, str(tmp_path / "resumed"))
    refresh_warehouse(spark, awkward, uninterrupted_dir)
    with fail_before_append(TRANSACTIONS):
        refresh_warehouse(spark, resumed_dir, resumed_dir)
    added_counts = dict(
        collect_sorted_rows(
            refresh_warehouse(spark, resumed_dir, resumed_dir), "table_name", "added"
        )
    )

    assert [name for name, count in added_counts.items() if count] == [
        "fact_transactions"
    ]
    for table in (
        *WAREHOUSE_TABLES,
        *map(quarantine_of, (PRODUCT_BATCH, SIGNUPS, FEED)),
    ):
        assert read_stored_rows(resumed_dir, table) == read_stored_rows(
            uninterrupted_dir, table
        )


def test_onboarding_recovers_from_partial_write_and_is_idempotent(
    spark, awkward, tmp_path
):
    folder = shutil.copytree(awkward, str(tmp_path / "warehouse"))
    with fail_before_append(ACCOUNTS):
        onboard_signups(spark, folder, folder)
    assert len(read_stored_rows(folder, CUSTOMERS)) > len(
        read_stored_rows(awkward, CUSTOMERS)
    )
    onboard_signups(spark, folder, folder)
    assert onboard_signups(spark, folder, folder).filter("outcome = 'loaded'").isEmpty()

    signups = {row["signup_seq"]: row for row in read_table_rows(awkward, SIGNUPS)}
    outcomes = run_sql(awkward, build_check_sql("onboard_signups"))[1]
    signup_seqs_by_table = {
        ACCOUNTS: [seq for seq, _, _, outcome, _ in outcomes if outcome == "loaded"],
        CUSTOMERS: [seq for seq, *_, is_new in outcomes if is_new],
    }
    for table, seqs in signup_seqs_by_table.items():
        new_rows = [tuple(signups[seq][name] for name in table.columns) for seq in seqs]
        assert Counter(read_stored_rows(folder, table)) == Counter(
            read_stored_rows(awkward, table) + new_rows
        )
    quarantined = sorted(
        (row["signup_seq"], row["reason"])
        for row in read_table_rows(folder, quarantine_of(SIGNUPS))
    )
    assert quarantined == sorted(
        (seq, outcome) for seq, _, _, outcome, _ in outcomes if outcome != "loaded"
    )


def test_merge_preserves_immutable_columns_and_is_idempotent(spark, awkward, tmp_path):
    with fail_before_publish("_replacements"):
        merge_transaction_updates(spark, awkward, str(tmp_path))
    assert_matches_sql(
        merge_transaction_updates(spark, awkward, str(tmp_path)),
        "merge_transaction_updates",
        awkward,
    )

    immutable_cols = [
        name
        for name in TRANSACTIONS.columns
        if name not in ("status", "trnx_amt", "trx_timestamp")
    ]
    original_df = read_table(spark, awkward, TRANSACTIONS)
    merged_rows = read_stored_rows(tmp_path, TRANSACTIONS)
    matched_df = read_table(spark, str(tmp_path), TRANSACTIONS).join(
        original_df, "id", "left_semi"
    )
    assert collect_sorted_rows(matched_df, *immutable_cols) == collect_sorted_rows(
        original_df, *immutable_cols
    )

    assert set(
        collect_sorted_rows(
            merge_transaction_updates(spark, awkward, str(tmp_path)), "action"
        )
    ) == {("kept",)}
    assert read_stored_rows(tmp_path, TRANSACTIONS) == merged_rows


def make_purchase(transaction_id, transaction_date, **overrides):
    return {
        "trnx_id": transaction_id,
        "trnx_date": transaction_date,
        "trnx_amt": "1.00",
        "status": "APPROVED",
        **overrides,
    }


def write_small_portfolio(folder, *facts):
    return write_source(
        folder,
        dim_merchants=[{"merchant_code": "m", "category": "travel"}],
        dim_customers=[{"customer_id": "c"}],
        dim_accounts=[{"account_id": "a", "customer_id": "c"}],
        fact_transactions=[
            row | {"id": i, "account_id": "a", "merchant_code": "m"}
            for i, row in enumerate(facts)
        ],
    )


@pytest.mark.parametrize("in_place", [False, True])
def test_reports_reflect_updates_from_consecutive_merges(spark, tmp_path, in_place):
    facts = [
        make_purchase("x", "2025-01-05"),
        make_purchase("y", "2025-02-05"),
        make_purchase("z", "2025-02-06"),
        make_purchase("u", None),
    ]
    source = write_small_portfolio(tmp_path / "source", *facts)
    output = source if in_place else str(tmp_path)
    update_fields = {"trx_timestamp": "2025-03-01"}
    feeds = [
        [
            make_purchase("x", None, status="CHARGEBACK_PROCESSED"),
            make_purchase("u", None),
        ],
        [make_purchase("y", None, trnx_amt="40.00")],
    ]
    for feed in feeds:
        messages = [row | update_fields | {"feed_seq": i} for i, row in enumerate(feed)]
        pq.write_table(
            arrow_table(FEED, messages), f"{table_path(source, FEED)}/part-0000.parquet"
        )
        assert merge_transaction_updates(spark, source, output).count() == 4
    tables = {table.name: read_table(spark, source, table) for table in INPUT_TABLES}
    tables[TRANSACTIONS.name] = read_table(spark, output, TRANSACTIONS)
    assert collect_sorted_rows(
        baseline_spend(spark, tables), "spend", "transactions"
    ) == [(41, 2)]


def test_refresh_writes_only_affected_partitions_and_reports_prune_old_ones(
    spark, tmp_path, capsys
):
    source = write_small_portfolio(
        tmp_path, make_purchase("old", "2023-05-01"), make_purchase("x", "2025-01-05")
    )
    layout_transactions(spark, source, source)
    files_before = set(tmp_path.glob("fact_transactions.parquet/*/part-*"))
    add_file(
        source,
        FEED,
        [
            make_purchase(
                "y",
                "2025-02-05",
                feed_seq=1,
                account_id="a",
                merchant_code="m",
                trnx_amt="99",
            )
        ],
    )
    for expected_added in (1, 0):
        report = collect_sorted_rows(
            refresh_and_report(spark, source, source),
            "trnx_month",
            "added",
            "baseline_spend",
        )
        assert report == [
            (date(2025, 1, 1), 0, 1),
            (date(2025, 2, 1), expected_added, 99),
        ]
    files_after = set(tmp_path.glob("fact_transactions.parquet/*/part-*"))
    assert files_before < files_after and [
        path.parent.name for path in files_after - files_before
    ] == ["trnx_month=2025-02-01"]

    # Deliberately corrupt the old month's partition so that any scan of it, eager or lazy, fails.
    min(files_before).write_bytes(b"spoiled")
    main(["cashback_cannibalization", "--source", source])
    assert "|100.00" in capsys.readouterr().out


def test_incremental_summary_matches_full_recompute_after_appends(
    spark, awkward, tmp_path
):
    source = shutil.copytree(awkward, str(tmp_path / "source"))
    refresh_monthly_summary(spark, source, str(tmp_path))
    add_file(
        source, FEED, [make_purchase("never summarized", "2024-05-05", feed_seq=10**6)]
    )
    append_new_transactions(spark, source, source)
    with fail_before_publish("monthly_summary"):
        refresh_monthly_summary(spark, source, str(tmp_path))
    add_file(
        source, TRANSACTIONS, [make_purchase("during the stop", "2024-06-06", id=2**60)]
    )
    assert_matches_sql(
        refresh_monthly_summary(spark, source, str(tmp_path)),
        "refresh_monthly_summary",
        source,
    )


def test_summary_rewrites_only_months_with_new_rows(spark, tmp_path):
    def get_rewritten_months(version):
        [marker] = tmp_path.glob(f"monthly_summary/changes/v{version:08d}-*/_PUBLISHED")
        return {
            month.month
            for month in pq.read_table(marker.parent)["trnx_month"].to_pylist()
        }

    source = write_source(
        tmp_path / "source",
        fact_transactions=[
            make_purchase("a", "2025-01-05", id=1),
            make_purchase("b", "2025-02-05", id=2, product_code=101),
        ],
        incoming_transactions=[
            make_purchase("a", "2025-01-06", feed_seq=1),
            make_purchase("c", "2025-02-06", feed_seq=2),
        ],
    )
    refresh_monthly_summary(spark, source, str(tmp_path))
    add_file(
        source,
        FEED,
        [
            make_purchase("c", "2025-01-07", feed_seq=3),
            make_purchase("d", "2025-03-01", feed_seq=4),
        ],
    )
    with fail_before_publish("monthly_summary"):
        refresh_monthly_summary(spark, source, str(tmp_path))
    summary_df = refresh_monthly_summary(spark, source, str(tmp_path))

    assert [get_rewritten_months(version) for version in range(4)] == [
        {1, 2},
        {2},
        {3},
        set(),
    ]
    assert collect_sorted_rows(summary_df) == [
        (date(2025, 1, 1), None, 1, 1, 0, False),
        (date(2025, 2, 1), None, 1, 1, 1, True),
        (date(2025, 2, 1), 101, 1, 1, 0, True),
        (date(2025, 3, 1), None, 1, 1, 1, True),
    ]


def test_malformed_lines_are_quarantined_with_raw_text(spark, awkward, tmp_path):
    valid_ids = {
        line_id
        for (line_id,) in collect_sorted_rows(
            read_chunk_records(spark, awkward, str(tmp_path)), "line_id"
        )
    }
    [malformed_dir] = tmp_path.glob("chunk_records/*/outcome=malformed")
    assert collect_sorted_rows(
        spark.read.parquet(str(malformed_dir)), "line_id", "batch_no", "raw_line"
    ) == [
        row
        for row in read_stored_rows(awkward, CHUNK_LINES)
        if row[0] not in valid_ids and row[2] and row[2][:3] != "id,"
    ]


@pytest.mark.parametrize(
    "stop_at", [TRANSACTIONS, FINISHED_CHUNKS], ids=lambda table: table.name
)
def test_resumed_chunk_load_skips_finished_chunks(spark, awkward, tmp_path, stop_at):
    tables = {table.name: read_table(spark, awkward, table) for table in INPUT_TABLES}
    lines_df = tables["chunk_lines"]
    load_csv_chunks(
        spark, tables | {"chunk_lines": lines_df.filter("batch_no < 3")}, str(tmp_path)
    )

    # Deliberately corrupt the finished chunks so that reprocessing them would change the counts.
    corrupted_df = lines_df.selectExpr(
        "line_id", "batch_no", "if(batch_no < 3, 'spoiled', raw_line) AS raw_line"
    )
    with fail_before_append(stop_at):
        load_csv_chunks(spark, tables | {"chunk_lines": corrupted_df}, str(tmp_path))
    report_df = load_csv_chunks(
        spark, tables | {"chunk_lines": corrupted_df}, str(tmp_path)
    )
    assert_fully_loaded(report_df, awkward, tmp_path)


def test_late_chunk_replaces_duplicate_ids_and_each_wave_is_checkpointed(
    spark, awkward, tmp_path
):
    tables = {table.name: read_table(spark, awkward, table) for table in INPUT_TABLES}
    load_csv_chunks(
        spark,
        tables | {"chunk_lines": tables["chunk_lines"].filter("batch_no > 2")},
        str(tmp_path),
    )
    with fail_before_append(FINISHED_CHUNKS, after=1):
        load_csv_chunks(spark, awkward, str(tmp_path), chunks_per_wave=1)
    finished_chunks = [row[0] for row in read_stored_rows(tmp_path, FINISHED_CHUNKS)]
    assert 1 in finished_chunks and 2 not in finished_chunks
    assert_fully_loaded(
        load_csv_chunks(spark, awkward, str(tmp_path)), awkward, tmp_path
    )
    assert read_stored_rows(tmp_path, DISPLACED_LINES)


def assert_fully_loaded(report_df, source, output):
    assert_matches_sql(report_df, "load_csv_chunks", source)
    raw_lines_by_id = {
        line_id: line for line_id, _, line in read_stored_rows(source, CHUNK_LINES)
    }
    quarantined = read_table_rows(str(output), quarantine_of(CHUNK_LINES))
    assert all(
        row["raw_line"] == raw_lines_by_id[row["line_id"]] for row in quarantined
    )
    outcomes = ["malformed", "orphaned", "repeated"]
    reason_counts = Counter(row["reason"].partition(":")[0] for row in quarantined)
    assert reason_counts == dict(
        zip(outcomes, report_df.groupBy().sum(*outcomes).first())
    )

    quarantined_ids = {row["line_id"] for row in quarantined}
    parsed_rows = run_sql(source, build_check_sql("read_chunk_records"))[1]
    assert Counter(read_stored_rows(output, TRANSACTIONS)) == Counter(
        row[2:] for row in parsed_rows if row[0] not in quarantined_ids
    )
