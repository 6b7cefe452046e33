"""Tests for lossless CSV round trips, chunk sizing, strict parsing and resumable transfers."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from cardfolio.model import CHUNK_LINES, TRANSACTIONS
from cardfolio.operators.constraints import ConstraintViolation
from cardfolio.plans.loading.chunk_folder import (
    CHUNK_RECORDS,
    FINISHED_FILES,
    SKIPPED_FILES,
    load_chunk_folder,
)
from cardfolio.plans.storage.export import (
    export_transactions_csv,
    resplit_chunk_files,
    split_csv_in_file_order,
    split_export_into_chunks,
)
from cardfolio.plans.storage.transfer import (
    TRANSFERRED_CHUNKS,
    transfer,
    transfer_fact_table,
    get_pending_chunks,
    verify_transfer,
)
from cardfolio.session import temporary_settings
from cardfolio.sources.chunk_lines import HEADER, parse_records, split_records
from cardfolio.sources.csv_files import export_csv, read_csv, read_large_csv
from cardfolio.sources.large_csv import read_csv_records
from cardfolio.sources.scratch import scratch_folder
from cardfolio.sources.tables import literal_rows, read_table
from cardfolio.sources.versions import VersionedFolder
from cardfolio.sources.warehouse import Warehouse, quarantine_of
from tests.support import (
    add_file,
    assert_matches_sql,
    physical_plan,
    collect_sorted_rows,
    fail_before_append,
    read_stored_rows,
    read_table_rows,
    write_source,
)

TRICKY_TEXT = st.text(
    st.sampled_from('",\\\r\n \t#\x00é😀') | st.characters(exclude_categories=["Cs"]),
    max_size=6,
)

# Limit the number of examples: each one is a whole table and runs several Spark jobs.
FEW_EXAMPLES = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def list_part_files(folder):
    return sorted(Path(folder).rglob("part-*"))


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file, strict=True))


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(st.none() | TRICKY_TEXT, st.none() | TRICKY_TEXT),
        min_size=40,
        max_size=60,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, pairs):
    schema = "id int, a string, b string"
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    path = export_csv(
        literal_rows(spark, schema, rows), f"{scratch_folder(spark)}/export"
    )
    assert collect_sorted_rows(read_csv(spark, path, schema)) == rows


@FEW_EXAMPLES
@given(st.lists(TRICKY_TEXT, min_size=60, max_size=80), st.sampled_from(["\n", "\r\n"]))
def test_read_large_csv_reads_one_file_across_partitions(
    spark, tmp_path_factory, texts, line_end
):
    values = [*texts, None, "", "spans\n" * 80, '\n"\n\n']
    rows = [(row_id, value, values[row_id - 1]) for row_id, value in enumerate(values)]
    path = tmp_path_factory.mktemp("export") / "all.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator=line_end).writerows(
            [("id", "a", "b"), *rows]
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert (
            spark.read.text(str(path))
            .select("_metadata.file_block_start")
            .distinct()
            .count()
            > 5
        )
        records_df = read_large_csv(spark, str(path), "id int, a string, b string")
    assert collect_sorted_rows(records_df) == rows


def test_read_large_csv_raises_on_unclosed_quote(spark, tmp_path):
    # Synthetic malformed file.
    (tmp_path / "cut.csv").write_text('id,a\n1,"whole"\n2,"cut\n3,b\n')
    with pytest.raises(Exception, match="Unclosed quote"):
        read_large_csv(spark, str(tmp_path), "id int, a string")


def test_export_writes_standard_csv_and_overwrites_on_rerun(spark, tmp_path):
    row = {
        "id": 7,
        "merchant_code": "",
        "merchant_code_description": ' a "b",\nc\\',
        "trnx_date": "2025-02-03",
        "trx_timestamp": "2025-02-03 04:05:06.000007",
        "location_zipcode": "01001",
        "fees": "39",
    }
    export_transactions_csv(
        spark,
        write_source(tmp_path / "old", fact_transactions=[{"id": 1}]),
        str(tmp_path),
    )
    result_df = export_transactions_csv(
        spark, write_source(tmp_path / "new", fact_transactions=[row]), str(tmp_path)
    )
    [part_file] = list_part_files(tmp_path / "export")
    expected = '7,,,""," a ""b"",\nc\\",,,,2025-02-03,2025-02-03 04:05:06.000007,01001,,,39.00,,,,'
    assert part_file.read_text(encoding="utf-8") == f"{HEADER}\n{expected}\n"
    assert collect_sorted_rows(result_df, "id") == [(7,)]


@pytest.mark.parametrize(
    ("records", "sizes"), [(10, [4, 4, 2]), (8, [4, 4]), (3, [3]), (0, [])]
)
def test_split_writes_exact_chunk_sizes_and_removes_stale_chunks(
    spark, tmp_path, records, sizes
):
    rows = [
        {"id": 9 * n, "merchant_code_description": "two\nlines", "fees": "12"}
        for n in range(records, 0, -1)
    ]
    source = write_source(tmp_path / "source", fact_transactions=rows)
    split_export_into_chunks(spark, source, str(tmp_path), chunk_records=1)
    result_df = split_export_into_chunks(spark, source, str(tmp_path), chunk_records=4)

    chunks = [read_csv_rows(path) for path in list_part_files(tmp_path / "chunks")]
    assert [len(chunk) - 1 for chunk in chunks] == sizes
    assert all(chunk[0] == TRANSACTIONS.columns for chunk in chunks)
    assert [(r[0], r[13]) for chunk in chunks for r in chunk[1:]] == [
        (str(9 * n + 9), "12.00") for n in range(records)
    ]
    positions = collect_sorted_rows(result_df, "id", "batch_no", "row_in_chunk")
    assert positions == [(9 * n + 9, n // 4 + 1, n % 4 + 1) for n in range(records)]


def test_parallel_split_writes_one_file_per_chunk(spark, medium, tmp_path):
    split_export_into_chunks(spark, medium, str(tmp_path), chunk_records=1500)
    ids = sorted(row["id"] for row in read_table_rows(medium, TRANSACTIONS))
    chunks = [read_csv_rows(path)[1:] for path in list_part_files(tmp_path / "chunks")]
    expected = [ids[start : start + 1500] for start in range(0, len(ids), 1500)]
    assert [[int(record[0]) for record in chunk] for chunk in chunks] == expected


def test_split_accepts_existing_export(spark, awkward, tmp_path):
    export = export_csv(read_table(spark, awkward, TRANSACTIONS), f"{tmp_path}/export")
    assert_matches_sql(
        split_export_into_chunks(spark, "unused", export=export),
        "split_export_into_chunks",
        awkward,
    )


def test_export_and_split_are_idempotent(spark, awkward, tmp_path):
    export = export_csv(
        read_table(spark, awkward, TRANSACTIONS), f"{tmp_path}/in/export"
    )
    for _ in range(2):
        export_transactions_csv(spark, awkward, f"{tmp_path}/exported")
        split_export_into_chunks(
            spark, "unused", f"{tmp_path}/split", export, chunk_records=500
        )
    for output in ("exported", "split"):
        ids = [
            int(record[0])
            for path in list_part_files(tmp_path / output)
            for record in read_csv_rows(path)[1:]
        ]
        assert sorted(ids) == [
            row[0] for row in read_stored_rows(awkward, TRANSACTIONS)
        ]


def test_split_matches_columns_by_name_and_rejects_invalid_header(spark, tmp_path):
    values = {
        "id": "1",
        "fees": "39.00",
        "interest": "1.11",
        "merchant_code_description": "a\uffffb",
    }
    columns = TRANSACTIONS.columns[::-1]
    export = tmp_path / "export.csv"
    export.write_text(
        f"{','.join(columns)}\n{','.join(values.get(name, '') for name in columns)}\n",
        encoding="utf-8",
    )
    result_df = split_export_into_chunks(spark, "unused", export=str(export))
    assert collect_sorted_rows(
        result_df, "id", "fees", "merchant_code_description"
    ) == [(1, "39.00", "a\uffffb")]

    export.write_text("id,fees\n1,2\n")
    with pytest.raises(ValueError, match="header"):
        split_export_into_chunks(spark, "unused", export=str(export))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_csv_preserves_header_record_order_and_raw_text(
    spark, tmp_path, line_end
):
    header = f'note,"long\nname"{line_end}'
    notes = ["007", '""', '"a,\n\n""b"""', " é\\ ", '"' + "spans\n" * 60 + '"']
    records = [f"{notes[n % 5]},{n * 37 % 11}{line_end}" for n in range(47)]
    (tmp_path / "any.csv").write_bytes(
        (header + "".join(records[:9]) + line_end + "".join(records[9:])).encode()
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        result_df = split_csv_in_file_order(
            spark, f"{tmp_path}/any.csv", f"{tmp_path}/out", chunk_records=20
        )
    chunks = [path.read_bytes().decode() for path in list_part_files(tmp_path / "out")]
    assert chunks == [
        header + "".join(records[start : start + 20]) for start in (0, 20, 40)
    ]
    assert collect_sorted_rows(result_df) == [
        (n // 20 + 1, n % 20 + 1, record[:-1]) for n, record in enumerate(records)
    ]


def test_chunk_load_resumes_after_failure_and_restores_all_rows(
    spark, awkward, tmp_path
):
    split_export_into_chunks(spark, awkward, str(tmp_path), chunk_records=400)
    staging = f"{tmp_path}/chunks"
    target = tmp_path / "target"
    with fail_before_append(FINISHED_FILES, after=1):
        load_chunk_folder(spark, staging, str(target), files_per_wave=2)
    assert [row[1:] for row in read_stored_rows(target, FINISHED_FILES)] == [
        (1, 400, 0),
        (2, 400, 0),
    ]

    loaded_df = load_chunk_folder(spark, staging, str(target))
    assert collect_sorted_rows(loaded_df.drop("batch_no")) == read_stored_rows(
        awkward, TRANSACTIONS
    )
    assert [row[2] for row in read_stored_rows(target, FINISHED_FILES)] == [
        400,
        400,
        400,
        400,
        200,
    ]


def test_chunk_load_skips_unrecognized_files_and_quarantines_bad_records(
    spark, tmp_path
):
    def make_line(key, fees=""):
        return ",".join(
            {"id": key, "fees": fees}.get(name, "") for name in TRANSACTIONS.columns
        )

    def stage_and_load(files):
        for name, lines in files.items():
            (staging / name).write_text("".join(f"{line}\r\n" for line in lines))
        return collect_sorted_rows(
            load_chunk_folder(spark, str(staging), str(tmp_path)), "id", "batch_no"
        )

    (staging := tmp_path / "new files").mkdir()
    # Synthetic malformed files.
    part2_lines = [
        HEADER,
        make_line("1"),
        make_line("1", "2"),
        make_line("2", "x"),
        "END",
        '3,"cut',
        make_line("4"),
    ]
    assert stage_and_load(
        {
            "part [a] 2.csv": part2_lines,
            "manifest.txt": ['"odd'],
            "other_5.csv": ["a,b", "1,2"],
        }
    ) == [(1, 2)]
    assert stage_and_load(
        {"part_1.csv": [HEADER, make_line("1", "3"), make_line("5")]}
    ) == [(1, 2), (5, 1)]

    assert sorted(row[1] for row in read_stored_rows(tmp_path, SKIPPED_FILES)) == [
        "not_numbered",
        "unknown_header",
    ]
    assert sorted(row[1:] for row in read_stored_rows(tmp_path, FINISHED_FILES)) == [
        (1, 1, 1),
        (2, 1, 4),
    ]
    assert {
        row["record"]: row["reason"]
        for row in read_table_rows(str(tmp_path), quarantine_of(CHUNK_RECORDS))
    } == {
        make_line("1", "2"): "repeated",
        make_line("1", "3"): "repeated",
        make_line("2", "x"): "fees: unparsable",
        "END": "invalid_csv",
        "\r\n".join(part2_lines[-2:]): "invalid_csv",
    }


def test_chunk_load_writes_raw_text_and_facts_once_without_shuffle(
    spark, tmp_path, monkeypatch
):
    (staging := tmp_path / "staging").mkdir()
    lines = [str(key) + "," * 17 for key in range(600)]
    (staging / "part_1.csv").write_text("\n".join([HEADER, *lines]))
    original_init = DataFrameWriter.__init__
    raw_plans = []
    fact_plans = []

    def record_plan(writer, df):
        if {"value", "record"} & set(df.columns) and any(
            lines[7] in tuple(row) for row in df.collect()
        ):
            raw_plans.append(physical_plan(df))
        if "trnx_month" in df.columns:
            fact_plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    assert load_chunk_folder(spark, str(staging), f"{tmp_path}/target").count() == 600
    assert len(raw_plans) == len(fact_plans) == 1
    assert "Exchange hashpartitioning" not in raw_plans[0] + fact_plans[0]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_record_positions_are_preserved_across_plain_quoted_and_blank_lines(
    spark, tmp_path, broadcast_limit
):
    rng, expected = random.Random(0), []
    sample_records = [
        "a,b",
        '"a",""',
        "",
        '"a\n\nb",c',
        '"a\nb","c\nd"',
        '"' + "long\n" * 1_100 + '"',
    ]
    for name, weights in (
        ("dense", [50, 50, 50, 50, 50, 1]),
        ("sparse", [2_000, 200, 2, 2, 2, 1]),
    ):
        records = rng.choices(sample_records, weights, k=3_000)
        (tmp_path / name).write_text("\n".join(records))
        expected += [(name, *entry) for entry in enumerate(filter(None, records))]
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "7000",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with temporary_settings(
        spark, spark_conf | {"spark.sql.files.openCostInBytes": "1"}
    ):
        result_df = read_csv_records(spark, str(tmp_path)).selectExpr(
            "substring_index(file, '/', -1)", "position", "record"
        )
        assert collect_sorted_rows(result_df) == expected


def test_resplit_writes_header_per_file_and_preserves_raw_text(
    spark, awkward, tmp_path
):
    resplit_chunk_files(spark, awkward, str(tmp_path), factor=5)
    resplit_chunk_files(spark, awkward, str(tmp_path), factor=2)
    paths = list_part_files(tmp_path / "resplit_chunks")
    chunks = [path.read_bytes().decode().split("\n")[:-1] for path in paths]
    lines = [
        line
        for _, _, line in read_stored_rows(awkward, CHUNK_LINES)
        if line and not line.startswith("id,")
    ]
    assert [chunk[0] for chunk in chunks] == [HEADER] * 8
    assert [line for chunk in chunks for line in chunk[1:]] == lines


def test_transfer_produces_exact_copy_after_two_failures(spark, awkward, tmp_path):
    transactions_df = read_table(spark, awkward, TRANSACTIONS)
    target = Warehouse(spark, str(tmp_path))
    with fail_before_append(TRANSFERRED_CHUNKS):
        transfer(transactions_df, target, chunk_records=500, chunks_per_wave=3)
    with fail_before_append(TRANSFERRED_CHUNKS, after=2):
        transfer(transactions_df, target, chunk_records=500, chunks_per_wave=1)
    staged_version = VersionedFolder(spark, f"{tmp_path}/staging").current()
    assert list(get_pending_chunks(target, staged_version)) == [3, 4]

    for _ in range(2):
        totals_df = transfer_fact_table(
            spark, awkward, str(tmp_path), chunk_records=500
        )
        assert read_stored_rows(tmp_path, TRANSACTIONS) == read_stored_rows(
            awkward, TRANSACTIONS
        )
    assert collect_sorted_rows(totals_df.groupBy("batch_no").sum("row_count")) == [
        (1, 500),
        (2, 500),
        (3, 500),
        (4, 300),
    ]


def test_resumed_transfer_includes_new_source_rows(spark, tmp_path):
    source = write_source(
        tmp_path / "source", fact_transactions=[{"id": 5}, {"id": 7}, {"id": 9}]
    )
    with fail_before_append(TRANSFERRED_CHUNKS):
        transfer_fact_table(spark, source, str(tmp_path), chunk_records=2)
    add_file(source, TRANSACTIONS, [{"id": 6}])
    totals_df = transfer_fact_table(
        spark, source, str(tmp_path), chunk_records=2, rehearse_stop=False
    )
    assert collect_sorted_rows(totals_df, "batch_no", "first_id", "last_id") == [
        (1, 5, 7),
        (2, 9, 9),
        (3, 6, 6),
    ]


@pytest.mark.parametrize(
    "copy", [[(1, "a")], [(1, "a"), (2, "b"), (2, "b")], [(1, "a"), (2, "B")], []]
)
def test_verify_transfer_detects_missing_duplicate_and_modified_rows(spark, copy):
    source_df = literal_rows(spark, TRANSACTIONS.schema, [(1, "a"), (2, "b")])
    with pytest.raises(ConstraintViolation):
        verify_transfer(source_df, literal_rows(spark, TRANSACTIONS.schema, copy))


def make_lines_df(spark, lines):
    return literal_rows(
        spark,
        CHUNK_LINES.schema,
        [(line_id, 1, line) for line_id, line in enumerate(lines)],
    )


@FEW_EXAMPLES
@given(
    st.lists(st.lists(TRICKY_TEXT, min_size=17, max_size=17), min_size=5, max_size=8)
)
def test_split_records_parses_stdlib_csv_output(spark, records):
    def make_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(["1", *fields])
        return buffer.getvalue().removesuffix("\r\n")

    actual = collect_sorted_rows(
        split_records(make_lines_df(spark, map(make_line, records))),
        "line_id",
        "is_csv",
        *TRANSACTIONS.columns[1:],
    )
    assert actual == [
        (line_id, True, *(field or None for field in fields))
        for line_id, fields in enumerate(records)
    ]


def test_parse_records_reports_each_error_type(spark):
    def make_line(**values):
        return ",".join(
            {"id": "1", **values}.get(name, "") for name in TRANSACTIONS.columns
        )

    # Synthetic lines mapped to their expected parse error (None if valid).
    cases = {
        make_line(): None,
        make_line(
            trnx_amt='"-99999999.99"', product_code="-007", credit_card_number="😀" * 15
        ): None,
        make_line() + ",": "invalid_csv",
        make_line(status='"cut'): "invalid_csv",
        make_line(status='"a"b'): "invalid_csv",
        make_line(id='""'): "id: missing",
        make_line(id="9223372036854775808"): "id: overflow",
        make_line(product_code="101.0"): "product_code: unparsable",
        make_line(trnx_amt="100000000.00"): "trnx_amt: overflow",
        make_line(trnx_amt="1.005"): "trnx_amt: unparsable",
        make_line(fees="NaN"): "fees: unparsable",
        make_line(fees=" 1"): "fees: unparsable",
        make_line(trnx_date="2025-02-30"): "trnx_date: unparsable",
        make_line(trx_timestamp="2025-02-03 24:00:00"): "trx_timestamp: unparsable",
        make_line(trnx_id="0" * 32): "trnx_id: unparsable",
        make_line(credit_card_number="0" * 16): "credit_card_number: too_long",
    }
    assert (
        dict(
            collect_sorted_rows(
                parse_records(make_lines_df(spark, cases)), "raw_line", "problem"
            )
        )
        == cases
    )

    uuid = "ABCDEF01-0000-4000-8000-00000000000A"
    valid_line = make_line(
        trnx_id=uuid,
        fees="12.0",
        location_zipcode="01001",
        trx_timestamp="2024-03-10 02:30:00.5",
    )
    assert collect_sorted_rows(
        parse_records(make_lines_df(spark, [valid_line])),
        "trnx_id",
        "fees",
        "location_zipcode",
        "trx_timestamp",
    ) == [
        (
            uuid.lower(),
            Decimal("12.00"),
            "01001",
            datetime(2024, 3, 10, 2, 30, 0, 500_000),
        )
    ]
