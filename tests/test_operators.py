"""Test general-purpose operators against brute-force implementations on skewed input with ties and nulls."""

import math
import random
import re
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from cardfolio.model import ACCOUNTS, CUSTOMERS, PRODUCTS
from cardfolio.operators import constraints
from cardfolio.operators.constraints import (
    ConstraintViolation,
    audit_foreign_key,
    audit_primary_key,
    audit_types,
    audit_unique,
    enforce_constraints,
)
from cardfolio.operators.cooccurrence import shared_owner_counts
from cardfolio.operators.dedup import first_per_key, first_per_new_key
from cardfolio.operators.joins import anti_join, expand_rows, lookup_join
from cardfolio.operators.quantiles import exact_quantiles, with_quantile_scores
from cardfolio.operators.ranking import (
    assign_ids,
    with_global_index,
    with_block_aligned_index,
)
from cardfolio.operators.regression import (
    BINOMIAL,
    GAUSSIAN,
    LinearModel,
    fit_linear_model,
)
from cardfolio.operators.subtotals import rollup_levels
from cardfolio.session import temporary_settings
from cardfolio.sources.csv_files import text_schema
from cardfolio.sources.tables import literal_rows
from tests.support import sort_rows, physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows: a third with key 7, a sixth with a null key, and the rest spread over 5,000 keys."""
    return spark.range(60_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 5000 END AS k"
    )


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(4000).selectExpr("int(id) AS k", "-id AS v")
    salted_df = lookup_join(skewed, lookup_df, "k", how, spread_by="id")
    plain_df = skewed.join(lookup_df, "k", how)
    assert "_salt" in physical_plan(salted_df)
    assert (
        salted_df.toArrow().sort_by("id").to_pydict()
        == plain_df.toArrow().sort_by("id").to_pydict()
    )


def test_lookup_join_distributes_hot_and_null_keys(spark, skewed, no_broadcast):
    joined_df = lookup_join(
        skewed, spark.range(5000).selectExpr("id AS k", "id AS v"), "k", spread_by="id"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max_partition_size(joined_df) < 60_000 / 4


def test_lookup_join_broadcasts_small_table_or_only_hot_keys_of_large_table(
    spark, skewed
):
    def get_planned_joins(table_size):
        plan = physical_plan(
            lookup_join(skewed, spark.range(table_size).toDF("k"), "k", spread_by="id")
        )
        return set(re.findall(r"(\w+Join) \[(\w+)#", plan))

    assert get_planned_joins(10) == {("BroadcastHashJoin", "k")}
    assert get_planned_joins(10**9) == {
        ("SortMergeJoin", "k"),
        ("BroadcastHashJoin", "_key"),
    }


def test_anti_join_filters_small_batch_against_large_table(spark):
    batch_df = literal_rows(spark, "id bigint", [(5,), (-1,), (None,)])
    assert collect_sorted_rows(anti_join(batch_df, spark.range(3_000_000), "id")) == [
        (None,),
        (-1,),
    ]


def test_expand_rows_drops_rows_with_non_positive_or_null_counts(spark):
    df = literal_rows(spark, "k int", [(3,), (1,), (0,), (-2,), (None,)])
    assert collect_sorted_rows(expand_rows(df, col("k"), "n")) == [
        (1, 1),
        (3, 1),
        (3, 2),
        (3, 3),
    ]


def test_deduplication_keeps_entire_first_row_per_key(spark):
    batch_df = literal_rows(
        spark,
        "seq int, k int, v string",
        [(2, 5, "later"), (1, 5, None), (3, 1, "changed")],
    )
    assert collect_sorted_rows(first_per_key(batch_df, "k", "seq")) == [
        (1, 5, None),
        (3, 1, "changed"),
    ]
    assert collect_sorted_rows(
        first_per_new_key(
            batch_df, literal_rows(spark, "k int", [(1,), (1,)]), "k", "seq"
        )
    ) == [(1, 5, None)]


@pytest.mark.parametrize(
    "key",
    [
        "id * id - 999",
        "concat(array('', 'é', 'Z', '￮', '😀')[id % 5], md5(string(id)))",
    ],
)
def test_global_index_is_contiguous_and_distributed(spark, key):
    indexed_df = with_global_index(
        spark.range(30_000).selectExpr(f"{key} AS k"), "k", "place", start=2**40
    )
    assert [index for _, index in collect_sorted_rows(indexed_df)] == list(
        range(2**40, 2**40 + 30_000)
    )
    assert max_partition_size(indexed_df) < 30_000 / 4
    assert "SinglePartition" not in physical_plan(indexed_df)


def test_global_index_advances_by_row_weight(spark):
    indexed_df = with_global_index(
        spark.range(5000), "id", "first", weight=col("id") % 4 + 1
    )
    assert [index for _, index in collect_sorted_rows(indexed_df)] == list(
        accumulate((i % 4 + 1 for i in range(4999)), initial=1)
    )


@pytest.mark.parametrize("block", [1, 700, 5000, 20_000, 50_000])
def test_blocks_are_never_split_between_partitions(spark, block):
    indexed_df = with_block_aligned_index(
        spark.range(0, 60_000, 3), "id", "place", block
    )
    rows = collect_sorted_rows(indexed_df.withColumn("partition", spark_partition_id()))
    assert [index for _, index, _ in rows] == list(range(1, 20_001))
    assert len(
        {((index - 1) // block, partition) for _, index, partition in rows}
    ) == math.ceil(20_000 / block)


def test_assign_ids_continues_from_max_existing_id(spark):
    df = literal_rows(spark, "seq int", [(30,), (10,), (20,)])
    assert collect_sorted_rows(assign_ids(df, "seq", spark.range(4, 11))) == [
        (10, 11),
        (20, 12),
        (30, 13),
    ]
    assert collect_sorted_rows(assign_ids(df, "seq", spark.range(0))) == [
        (10, 1),
        (20, 2),
        (30, 3),
    ]


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(1)
    return {
        "spread": [
            Decimal(round(rng.lognormvariate(8, 4) * rng.choice([1, 1, -1]))) / 100
            for _ in range(997)
        ],
        "one_bin": [Decimal(10**19 + rng.randrange(300)) / 100 for _ in range(200)],
        "hot": [Decimal(rng.choice([0, 0, 0, 1, 2])) for _ in range(300)],
        "all_equal": [Decimal(4)] * 10,
        "four": [Decimal(value) for value in range(4)],
        "five": [Decimal(value) for value in range(5)],
    }


def test_exact_quantiles_match_sort_based_reference(spark, samples):
    groups = {**samples, None: [Decimal(1), Decimal(2)]}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    percentiles = [0, 1, 20, 50, 60, 99, 100]
    expected = [
        (
            group,
            percentile,
            sorted(values)[max(-(-percentile * len(values) // 100), 1) - 1],
            len(values),
        )
        for group, values in groups.items()
        for percentile in percentiles
    ]
    quantiles_df = exact_quantiles(
        literal_rows(spark, "g string, v decimal(20,2)", rows),
        "v",
        ["g"],
        percentiles,
        100,
    )
    assert collect_sorted_rows(quantiles_df) == sort_rows(expected)


def test_quantile_scores_use_count_of_strictly_lower_values(spark, samples):
    expected = [(group, None, None) for group in samples] + [
        (group, value, 1 + 5 * sum(other < value for other in values) // len(values))
        for group, values in samples.items()
        for value in values
    ]
    df = literal_rows(spark, "g string, v decimal(20,2)", [row[:2] for row in expected])
    assert collect_sorted_rows(
        with_quantile_scores(df, {"score": col("v")}, 5, col("g"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("dense_items", [0, 5, 70, 512])
def test_shared_owner_counts_are_exact_for_any_dense_item_count(spark, dense_items):
    rng = random.Random(2)
    baskets = [
        {int(rng.paretovariate(0.6)) % 90 for _ in range(6)} for _ in range(150)
    ] + [set(range(90))]
    expected = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    holdings_df = literal_rows(
        spark,
        "o int, i int",
        [(owner, item) for owner, basket in enumerate(baskets) for item in basket],
    )
    counts_df = shared_owner_counts(holdings_df, "o", "i", dense_items)
    assert collect_sorted_rows(counts_df) == sort_rows(
        (*pair, owner_count) for pair, owner_count in expected.items()
    )


def test_rollup_distinguishes_null_keys_from_subtotals_and_always_includes_grand_total(
    spark,
):
    df = literal_rows(spark, "a string, n int", [("x", 1), (None, 2)])
    assert collect_sorted_rows(rollup_levels(df, ["a"], "level", F.sum("n"))) == [
        (0, None, 3),
        (1, None, 2),
        (1, "x", 1),
    ]
    assert collect_sorted_rows(
        rollup_levels(df.filter("n > 5"), ["a"], "level", count("n"))
    ) == [(0, None, 0)]


def test_null_violates_primary_key_but_not_unique_or_foreign_key(spark):
    df = literal_rows(spark, "k int", [(1,), (1,), (2,), (None,), (None,)])
    assert collect_sorted_rows(audit_primary_key(df, "k")) == [(None, 2), (1, 2)]
    assert collect_sorted_rows(audit_unique(df, "k")) == [(1, 2)]
    assert collect_sorted_rows(
        audit_foreign_key(df, literal_rows(spark, "k int", [(1,)]), "k")
    ) == [(2, 1)]


@pytest.mark.parametrize("kind", ["primary", "unique", "foreign"])
def test_key_audit_task_count_scales_with_row_count(spark, monkeypatch, kind):
    monkeypatch.setattr(constraints, "_ROWS_PER_TASK", 100, raising=False)
    df = spark.range(4_000, numPartitions=2).selectExpr(
        "CASE WHEN id >= 3 THEN least(id, 3000) END AS k"
    )
    run_audit, expected = {
        "primary": (lambda: audit_primary_key(df, "k"), [(None, 3), (3_000, 1_000)]),
        "unique": (lambda: audit_unique(df, "k"), [(3_000, 1_000)]),
        "foreign": (
            lambda: audit_foreign_key(df, spark.range(0, 3_000, 1, 2).toDF("k"), "k"),
            [(3_000, 1_000)],
        ),
    }[kind]
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert collect_sorted_rows(run_audit()) == expected
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) == 40


@pytest.mark.parametrize(
    ("second_account", "complaint"),
    [
        (("a1", "c1", 101, "N2"), "dim_accounts.account_id = a1"),
        (("a2", "c1", 101, "N1"), "dim_accounts.account_number = N1"),
        (("a2", "c9", 101, "N2"), "dim_accounts.customer_id = c9"),
        (("a2", None, 999, None), "dim_accounts.product_code = 999"),
    ],
)
def test_constraint_violation_reports_column_and_value(
    spark, second_account, complaint
):
    rows_by_table = {
        PRODUCTS: [(101,)],
        CUSTOMERS: [("c1",)],
        ACCOUNTS: [("a1", "c1", 101, "N1"), second_account],
    }
    with pytest.raises(ConstraintViolation, match=complaint):
        enforce_constraints(
            {
                table: literal_rows(spark, table.schema, rows)
                for table, rows in rows_by_table.items()
            }
        )


def test_audit_types_supports_any_table(spark):
    raw_df = literal_rows(
        spark,
        text_schema(PRODUCTS),
        [("101", "n" * 101, "1e3", "1000.00"), ("1.0", "é" * 100, "5")],
    )
    assert collect_sorted_rows(audit_types(raw_df, PRODUCTS)) == [
        ("apr", 1, 0, 0, 1, 0),
        ("cashback_pct", 2, 0, 0, 0, 0),
        ("credit_line", 0, 0, 1, 0, 1),
        ("product_code", 0, 0, 1, 0, 1),
        ("product_name", 0, 1, 0, 0, 1),
    ]


def test_linear_model_recovers_coefficients_and_round_trips(spark, tmp_path):
    training_df = spark.range(200).selectExpr(
        "id % 7 AS x", "id % 11 AS y", "1 AS constant"
    )
    model = fit_linear_model(
        training_df, ["x", "y", "constant"], expr("3 + 2 * x - y"), GAUSSIAN
    )
    assert (
        training_df.agg(F.max(F.abs(model.predict() - expr("3 + 2 * x - y")))).first()[
            0
        ]
        < 0.01
    )
    model.save(spark, str(tmp_path / "model"))
    assert LinearModel.load(spark, str(tmp_path / "model")) == model


@pytest.mark.parametrize(
    ("rows", "label", "expected"),
    [(0, "true", 0), (9, "true", 1), (9, "false", 0), (9, "id > 4", 1)],
)
def test_logistic_model_handles_degenerate_training_data(spark, rows, label, expected):
    model = fit_linear_model(spark.range(rows), ["id"], expr(label), BINOMIAL)
    assert spark.range(8, 9).select(model.predict()).first()[0] == pytest.approx(
        expected, abs=0.01
    )
