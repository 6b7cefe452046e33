"""Test that streaming results are independent of batch boundaries, input order and restarts."""

import random
import shutil
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from unittest import mock

import pytest

from cardfolio.jobs import JOBS
from cardfolio.model import ACCOUNTS, CHUNK_LINES, FEED, TRANSACTIONS
from cardfolio.sources.batch_log import BatchLog
from cardfolio.sources.tables import read_table
from cardfolio.sources.versions import VersionedFolder
from cardfolio.streaming.customers import stream_customer_rfm
from cardfolio.streaming.landing import (
    stream_ingest_transactions,
    stream_load_chunk_files,
)
from cardfolio.streaming.offer_cost import stream_daily_offer_cost
from cardfolio.streaming.runner import TriggerConfig
from cardfolio.streaming.status import stream_hourly_status_counts
from cardfolio.streaming.velocity import stream_card_velocity
from tests.support import (
    add_file,
    assert_matches_sql,
    new_session,
    collect_sorted_rows,
    scan_metrics,
    fail_before_publish,
    read_stored_rows,
    read_table_rows,
    write_source,
)

# The last table each job writes in a micro-batch. Failing there leaves the most partially committed state.
LAST_WRITTEN_TABLES = {
    "stream_ingest_transactions": "messages",
    "stream_current_status": "transactions",
    "stream_hourly_status_counts": "hours",
    "stream_chargeback_matching": "pairs",
    "stream_daily_offer_cost": "days",
    "stream_customer_rfm": "customers",
    "stream_card_velocity": "alerts",
}

NOON = datetime(2026, 2, 1, 12)


@pytest.mark.parametrize("job", LAST_WRITTEN_TABLES)
def test_out_of_order_feed_matches_batch_result_after_restart(
    spark, awkward, tmp_path, job
):
    source = shutil.copytree(
        awkward,
        str(tmp_path / "source"),
        ignore=shutil.ignore_patterns(f"{FEED.name}*"),
    )
    messages = read_table_rows(awkward, FEED)
    random.Random(3).shuffle(messages)

    def run_job():
        return JOBS[job](
            spark,
            source,
            str(tmp_path),
            pace=TriggerConfig(files_per_batch=1, state_partitions=2),
        )

    add_file(source, FEED, messages[0::3])
    run_job()
    add_file(source, FEED, messages[1::3])
    with fail_before_publish(f"/{LAST_WRITTEN_TABLES[job]}/"):
        run_job()
    add_file(source, FEED, messages[2::3])
    assert_matches_sql(run_job(), job, awkward)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends messages to a small portfolio's feed, runs a job and returns its sorted rows."""
    source = write_source(
        tmp_path / "source",
        dim_merchants=[{"merchant_code": "9135", "category": "shopping"}],
        dim_customers=[{"customer_id": "c1"}, {"customer_id": "c2"}],
        dim_accounts=[
            {"account_id": "a1", "customer_id": "c1"},
            {"account_id": "a2", "customer_id": "c2"},
        ],
    )

    def append_and_run(job, *messages, **job_kwargs):
        add_file(source, FEED, messages)
        return collect_sorted_rows(job(spark, source, str(tmp_path), **job_kwargs))

    return append_and_run


def make_message(feed_seq, minutes=0, **overrides):
    return {
        "feed_seq": feed_seq,
        "received_at": NOON,
        "trx_timestamp": NOON + timedelta(minutes=minutes),
        "trnx_id": f"t{feed_seq}",
        "account_id": "a1",
        "credit_card_number": "0",
        "merchant_code": "9135",
        "trnx_date": "2026-02-01",
        "trnx_amt": "100.00",
        "status": "APPROVED",
        **overrides,
    }


def test_late_message_merges_two_sessions_into_one_alert(deliver):
    first_session = [make_message(n, minutes=n) for n in range(4)]
    second_session = [make_message(n, minutes=n) for n in range(8, 12)]
    assert [
        row[3] for row in deliver(stream_card_velocity, *first_session, *second_session)
    ] == [4, 4]
    merged_alerts = deliver(
        stream_card_velocity,
        make_message(5, minutes=5, status="DECLINED"),
        first_session[0],
    )
    assert merged_alerts == [("0", NOON, NOON + timedelta(minutes=11), 9, 1)]


def test_superseded_message_is_retracted_from_daily_offer_cost(deliver):
    assert deliver(stream_daily_offer_cost, make_message(1)) == [
        (date(2026, 2, 1), "shopping", 1, 100, 0, 3)
    ]
    chargeback = make_message(
        2,
        minutes=9,
        trnx_id="t1",
        trnx_date="2026-02-20",
        status="CHARGEBACK_PROCESSED",
    )
    assert deliver(stream_daily_offer_cost, chargeback) == [
        (date(2026, 2, 20), "shopping", 0, 0, 100, 0)
    ]
    assert (
        deliver(
            stream_daily_offer_cost,
            make_message(3, minutes=10, trnx_id="t1", trnx_date=None),
        )
        == []
    )


def test_lower_sequence_message_reassigns_transaction_to_another_customer(deliver):
    assert deliver(stream_customer_rfm, make_message(5, trnx_id="t")) == [
        ("c1", date(2026, 2, 1), 1, 100, 1)
    ]
    earlier_message = make_message(
        4, trnx_id="t", account_id="a2", trnx_date="2026-01-15", trnx_amt=None
    )
    assert deliver(stream_customer_rfm, earlier_message) == [
        ("c2", date(2026, 1, 15), 1, 0, 1)
    ]


def test_no_messages_are_lost_when_account_is_added_before_restart(deliver, tmp_path):
    with fail_before_publish("/ingest/"):
        deliver(
            stream_ingest_transactions,
            make_message(1),
            make_message(2, account_id="late"),
            make_message(3, trnx_id=None),
        )
    add_file(tmp_path / "source", ACCOUNTS, [{"account_id": "late"}])
    assert [row[5] for row in deliver(stream_ingest_transactions)] == [
        "landed",
        "landed",
        "null_key",
    ]
    assert {path.name for path in tmp_path.glob("ingest/messages/*/*/table=*")} == {
        "table=landed",
        "table=quarantined",
    }


def test_facts_appended_between_runs_are_counted_once(spark, deliver, tmp_path):
    source = str(tmp_path / "source")
    deliver(stream_customer_rfm, make_message(1))
    add_file(
        source,
        TRANSACTIONS,
        [
            make_message(1, id=1, trnx_amt="90.00"),
            make_message(2, id=2, trnx_date="2026-02-03"),
        ],
    )
    with fail_before_publish("/customers/"):
        deliver(stream_customer_rfm, make_message(2), make_message(3))
    add_file(
        source,
        TRANSACTIONS,
        [make_message(3, id=3, account_id="a2"), make_message(4, id=4)],
    )
    assert_matches_sql(
        stream_customer_rfm(spark, source, str(tmp_path)), "stream_customer_rfm", source
    )


def test_scan_size_for_small_batch_with_late_message_stays_bounded_as_history_grows(
    spark, deliver, tmp_path
):
    source = str(tmp_path / "source")
    original_scan = BatchLog._combined

    def append_and_run_all(*messages):
        add_file(source, FEED, messages)
        with ThreadPoolExecutor(thread_name_prefix="job") as pool:
            list(
                pool.map(
                    lambda job: JOBS[job](
                        new_session(spark), source, f"{tmp_path}/{job}"
                    ),
                    LAST_WRITTEN_TABLES,
                )
            )

    def measure_small_batch_scans(history_ids):
        add_file(source, TRANSACTIONS, (make_message(-n, id=n) for n in history_ids))
        append_and_run_all(
            *(
                make_message(2 * n, 60 * n, trnx_date=NOON.date() + timedelta(n // 24))
                for n in history_ids
            )
        )
        late_message = make_message(2 * history_ids.start + 1, 1, trnx_id="t2")
        scans, metrics = [], Counter()

        def record_scan(log, paths, blocks):
            df = original_scan(log, paths, blocks)
            # Exclude the full scan of the job's result table, which happens outside its micro-batches.
            if not threading.current_thread().name.startswith("job"):
                scans.append((paths[0], df))
            return df

        with mock.patch.object(BatchLog, "_combined", record_scan):
            append_and_run_all(
                late_message,
                make_message(
                    2 * history_ids.stop - 1,
                    60 * history_ids.stop,
                    trnx_date="2040-01-01",
                ),
            )
        for path, df in scans:
            [job] = [job for job in LAST_WRITTEN_TABLES if f"/{job}/" in path]
            metrics.update(
                {(job, name): value for name, value in scan_metrics(df).items()}
            )
        return metrics

    before = measure_small_batch_scans(range(1, 8_000))
    after = measure_small_batch_scans(range(8_000, 80_000))
    assert len(before) == 2 * len(LAST_WRITTEN_TABLES)
    assert all(after[metric] <= 3 * before[metric] for metric in before), (
        before,
        after,
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, deliver):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            deliver,
            stream_hourly_status_counts,
            make_message(1),
            pace=TriggerConfig(every="1 second"),
        )
        while not (spark.streams.active or future.done()):
            spark.range(1).count()
        for query in spark.streams.active:
            query.processAllAvailable()
            assert query.isActive
            query.stop()
        assert future.result() == [(NOON, None, 1, 1, 0, 0, 0)]


def test_chunk_load_handles_out_of_order_csv_files_across_restart(
    spark, medium, tmp_path
):
    staging_dir = tmp_path / "staging"
    staging_dir.mkdir()
    lines = read_stored_rows(medium, CHUNK_LINES)

    def stage_and_load_chunks(*chunk_numbers):
        for number in chunk_numbers:
            text = "".join(
                f"{line}\n" for _, batch_no, line in lines if batch_no == number
            )
            (staging_dir / f"transactions{number}.csv").write_text(
                text, encoding="utf-8"
            )
        return stream_load_chunk_files(
            spark,
            "unused",
            str(tmp_path),
            str(staging_dir),
            TriggerConfig(files_per_batch=1),
        )

    stage_and_load_chunks(4)
    with fail_before_publish("/transactions/"):
        stage_and_load_chunks(2)
    assert_matches_sql(stage_and_load_chunks(3, 1), "stream_load_chunk_files", medium)

    malformed_df = VersionedFolder(spark, f"{tmp_path}/chunk_load/malformed").read_all(
        CHUNK_LINES.schema
    )
    report_df = JOBS["load_csv_chunks"](spark, medium)
    assert collect_sorted_rows(
        malformed_df.groupBy("batch_no").count()
    ) == collect_sorted_rows(report_df, "batch_no", "malformed")
    assert {row[1:] for row in collect_sorted_rows(malformed_df)} <= {
        row[1:] for row in lines
    }


def test_unrecognized_file_does_not_block_chunk_load(spark, tmp_path):
    (staging_dir := tmp_path / "staging").mkdir()
    (staging_dir / "manifest.txt").write_text("one chunk\n")
    (staging_dir / "part1.csv").write_text("7" + "," * 17 + "\r\n")
    assert collect_sorted_rows(
        stream_load_chunk_files(spark, "unused", str(tmp_path), str(staging_dir)),
        "id",
        "status",
    ) == [(7, None)]
    malformed_df = VersionedFolder(spark, f"{tmp_path}/chunk_load/malformed").read_all(
        "raw_line string, problem string"
    )
    assert collect_sorted_rows(malformed_df) == [("one chunk", "not_a_chunk")]


def test_chunks_appended_to_chunk_lines_table_are_loaded(spark, awkward, tmp_path):
    later_chunks_df = read_table(spark, awkward, CHUNK_LINES).filter("batch_no > 1")
    stream_load_chunk_files(spark, {CHUNK_LINES.name: later_chunks_df}, str(tmp_path))
    assert_matches_sql(
        stream_load_chunk_files(spark, awkward, str(tmp_path)),
        "stream_load_chunk_files",
        awkward,
    )
