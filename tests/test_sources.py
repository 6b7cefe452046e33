"""Test scratch space, versioned outputs, upserts, the warehouse and physical layouts."""

from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cardfolio.jobs import JOBS
from cardfolio.model import PRODUCTS
from cardfolio.plans.portfolio import filter_date_range
from cardfolio.session import temporary_settings
from cardfolio.sources import versions
from cardfolio.sources.batch_log import BatchLog
from cardfolio.sources.keyed_table import KeyedTable
from cardfolio.sources.layout import (
    CUSTOMER_LAYOUT,
    LAYOUTS,
    TRANSACTION_LAYOUT,
    source_with_layouts,
    filter_by_country_and_state,
)
from cardfolio.sources.scratch import scratch_folder, scratch_scope
from cardfolio.sources.tables import literal_rows, read_table
from cardfolio.sources.versions import (
    VersionedFolder,
    publish_output,
    complete_pending_replacements,
)
from cardfolio.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    scan_metrics,
    fail_before_publish,
    read_stored_rows,
)


def count_files_read(df):
    return scan_metrics(df)["files"]


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_dirs(spark):
    outer_dir = Path(urlparse(scratch_folder(spark)).path)
    with scratch_scope():
        inner_dir = Path(urlparse(scratch_folder(spark)).path)
        assert inner_dir.is_dir()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_dir.parent == Path(urlparse(checkpoint_dir).path)
    assert outer_dir.is_dir() and not inner_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark)


def test_readers_never_see_an_unpublished_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.current() is None
    folder.store(spark.range(1))
    first_version = folder.current()
    with fail_before_publish("v00000002"):
        folder.store(spark.range(100, 101))
    assert folder.current() == first_version

    folder.store(spark.range(5, 6))
    assert collect_sorted_rows(folder.store(spark.range(200, 201), number=2)) == [(5,)]
    assert collect_sorted_rows(folder.read_all("id bigint")) == [(0,), (5,)]


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def make_changes(*pairs):
        return literal_rows(
            spark,
            "k string, v int, removed boolean",
            [(k, v, v is None) for k, v in pairs],
        )

    table = KeyedTable(spark, str(tmp_path), "k string, v int", key="k", merge_every=2)
    assert collect_sorted_rows(table.read()) == []
    table.upsert(
        make_changes(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)), version=1
    )
    table.upsert(make_changes(("a", 6), ("b", None), (None, 7)), version=2)
    table.upsert(make_changes(("c", 99)), version=2)
    assert collect_sorted_rows(table.read()) == [(None, 7), ("a", 6), ("c", 4)]
    assert all("/snapshots/" in path for path in table.read().inputFiles())

    table.upsert(make_changes(("b", 8), ("c", None)), version=3)
    assert collect_sorted_rows(table.read()) == [(None, 7), ("a", 6), ("b", 8)]
    assert collect_sorted_rows(
        KeyedTable.open(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(table.read())
    assert collect_sorted_rows(table.find(make_changes(("a", 0)), before=2)) == [
        ("a", 1),
        ("a", 2),
    ]


def test_batch_log_compacts_versions_and_caches_listings(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint", block="id", merge_every=3)
    with mock.patch.object(
        versions, "matching_paths", wraps=versions.matching_paths
    ) as listing_spy:
        for version in range(1, 14):
            log.append(spark.range(version, version + 1, numPartitions=1), version)
        assert listing_spy.call_count == 2
    assert collect_sorted_rows(log.rows()) == [(n,) for n in range(1, 14)]
    assert collect_sorted_rows(log.rows(before=9)) == [(n,) for n in range(1, 9)]
    assert len({Path(path).parent for path in log.rows().inputFiles()}) == 3


def test_interrupted_publish_keeps_previous_output_or_completes_on_recovery(
    spark, tmp_path
):
    def publish(row_id):
        publish_output(
            spark,
            f"{tmp_path}/out",
            spark.range(row_id, row_id + 1).write.parquet,
            spark.read.parquet,
        )

    publish(1)
    with fail_before_publish("_replacements"):
        publish(2)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(1,)]
    assert not list((tmp_path / "_replacements").iterdir())

    move_side_effects = [versions.move, mock.Mock(side_effect=OSError)]
    with mock.patch.object(
        versions, "move", lambda *args: move_side_effects.pop(0)(*args)
    ), pytest.raises(OSError):
        publish(3)
    complete_pending_replacements(spark, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(3,)]
    assert [
        pq.read_table(path).to_pylist()
        for path in tmp_path.glob("_replacements/*/previous/out")
    ] == [[{"id": 1}]]


def test_warehouse_tables_enforce_schema_support_sql_and_can_be_reopened(
    spark, tmp_path
):
    location = str(tmp_path / "it's a warehouse")
    warehouse = Warehouse(spark, location, "cards")
    initial_df = warehouse.read(PRODUCTS)
    mismatched_schema = "cashback_pct int, apr string, credit_line int, product_name string, product_code int, extra int"
    warehouse.append_rows(
        PRODUCTS,
        literal_rows(spark, mismatched_schema, [(3, "19.99", 5000, "Plain", 101, 0)]),
    )
    assert initial_df.count() == 0
    assert collect_sorted_rows(
        spark.sql("SELECT product_code, string(apr) FROM cards.dim_products")
    ) == [(101, "19.99")]

    reopened = Warehouse(spark, location, "cards_again")
    reopened.insert_if_absent(
        PRODUCTS, literal_rows(spark, PRODUCTS.schema, [(101, "Changed"), (102, "New")])
    )
    assert collect_sorted_rows(
        reopened.read(PRODUCTS), "product_code", "product_name"
    ) == [(101, "Plain"), (102, "New")]
    with pytest.raises(ValueError, match="already lies"):
        Warehouse(spark, str(tmp_path / "elsewhere"), "cards")


@pytest.fixture(scope="module")
def laid_out(spark, awkward, tmp_path_factory):
    location = tmp_path_factory.mktemp("layout")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for layout in LAYOUTS:
            layout.write(
                read_table(spark, awkward, layout.table).limit(3), str(location)
            )
            layout.write(read_table(spark, awkward, layout.table), str(location))
    return str(location)


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.table.name)
def test_layout_overwrites_previous_output_and_writes_all_rows_sorted(
    spark, awkward, laid_out, layout
):
    stored_df = layout.read(spark, laid_out)
    assert collect_sorted_rows(stored_df, *layout.table.columns) == read_stored_rows(
        awkward, layout.table
    )
    for path in stored_df.inputFiles():
        sort_keys = pq.ParquetFile(urlparse(path).path).read(list(layout.order))
        assert sort_keys.equals(
            sort_keys.sort_by(
                [(name, "ascending") for name in layout.order],
                null_placement="at_start",
            )
        )


def test_date_range_filter_prunes_month_partitions(spark, laid_out):
    stored_df = TRANSACTION_LAYOUT.read(spark, laid_out)
    january_df = filter_date_range(
        stored_df, lit(date(2024, 1, 1)), lit(date(2024, 1, 31))
    )
    assert (
        0
        < count_files_read(january_df)
        == sum("trnx_month=2024-01-01" in path for path in stored_df.inputFiles())
    )


@pytest.mark.parametrize(
    "state", ["Tessary", "tessary", "", None, "澄舟港", "Upper/Lower"]
)
def test_state_filter_reads_only_matching_partition(spark, laid_out, state):
    stored_df = CUSTOMER_LAYOUT.read(spark, laid_out)
    expected_df = stored_df.filter(
        (col("country") == "Tessary") & col("state").eqNullSafe(state)
    )
    actual_df = filter_by_country_and_state(stored_df, "Tessary", state)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert (
        count_files_read(actual_df)
        == expected_df.select("_metadata.file_path").distinct().count()
    )


def test_jobs_accept_layout_tables_as_dataframes(spark, awkward, laid_out):
    source = source_with_layouts(spark, awkward, laid_out)
    for job in (
        "cashback_cannibalization",
        "account_spend_trend",
        "export_transactions_csv",
    ):
        assert_matches_sql(JOBS[job](spark, source), job, awkward)
