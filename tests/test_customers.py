"""Tests for households (vs. union-find), frequent merchant sets (vs. Apriori) and resumable RFM backfills."""

import re
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from cardfolio.model import CUSTOMERS
from cardfolio.plans.customers.households import linked_customer_groups
from cardfolio.plans.customers.snapshots import month_ends_before, monthly_rfm_snapshots
from cardfolio.plans.spending.baskets import frequent_merchant_sets
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
    sql_rows,
    fail_before_publish,
    read_table_rows,
    write_source,
)


def households_by_union_find(source):
    customers = read_table_rows(source, CUSTOMERS)
    parent = {row["customer_id"]: row["customer_id"] for row in customers}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    first_id_by_contact = {}
    for row in customers:
        phone = re.sub("[^0-9]", "", row["customer_contact_no"] or "")
        email = (row["customer_email"] or "").strip(" ").lower()
        for contact in (("phone", phone), ("email", email)):
            if contact[1]:
                low, high = sorted(
                    (
                        find(row["customer_id"]),
                        find(
                            first_id_by_contact.setdefault(contact, row["customer_id"])
                        ),
                    )
                )
                parent[high] = low
    group_sizes = Counter(map(find, parent))
    return sort_rows((node, find(node), group_sizes[find(node)]) for node in parent)


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_households_match_union_find_reference(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert collect_sorted_rows(
        linked_customer_groups(spark, source)
    ) == households_by_union_find(source)


def test_households_handle_long_chain_and_widely_shared_phone(
    spark, no_broadcast, tmp_path
):
    # Synthetic contact details: adjacent customers in the chain alternately share a phone number or an email.
    chain = [
        {
            "customer_id": f"c{n:04d}",
            "customer_contact_no": f"1{n // 2}",
            "customer_email": f"{(n + 1) // 2}@x.test",
        }
        for n in range(600)
    ]
    shared_phone_rows = [
        {"customer_id": f"o{n:04d}", "customer_contact_no": "+0 00"}
        for n in range(1000)
    ]
    source = write_source(
        tmp_path, dim_customers=[*chain, *shared_phone_rows, {"customer_id": ""}]
    )
    groups = collect_sorted_rows(
        linked_customer_groups(spark, source), "group_id", "group_size"
    )
    assert Counter(groups) == {("c0000", 600): 600, ("o0000", 1000): 1000, ("", 1): 1}


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_frequent_merchant_sets_match_apriori_reference(spark, request, tables):
    source = request.getfixturevalue(tables)
    query = """
        SELECT list(DISTINCT merchant_code) FROM owned WHERE merchant_code IS NOT NULL
        GROUP BY customer_id, date_trunc('month', trnx_date)
    """
    baskets = [frozenset(codes) for (codes,) in sql_rows(source, query)]
    expected = []
    candidates = {frozenset([code]) for basket in baskets for code in basket}
    while candidates:
        counts = {
            codes: sum(codes <= basket for basket in baskets) for codes in candidates
        }
        frequent = {
            codes: count
            for codes, count in counts.items()
            if count >= 10 and 100 * count >= len(baskets)
        }
        expected += [
            ("|".join(sorted(codes)), len(codes), n, n / len(baskets))
            for codes, n in frequent.items()
        ]
        candidates = {
            a | b for a, b in combinations(frequent, 2) if len(a | b) == len(a) + 1
        }
    assert max(size for _, size, _, _ in expected) > 2
    assert_same_rows(frequent_merchant_sets(spark, source).collect(), expected)


def test_month_ends_before_handles_year_boundary_and_leap_day():
    assert month_ends_before(date(2024, 3, 31), 3) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert month_ends_before(None, 3) == []


def test_backfill_adds_only_missing_snapshots(spark, awkward, tmp_path):
    monthly_rfm_snapshots(spark, awkward, str(tmp_path), snapshots=4)
    with fail_before_publish("rfm_history"):
        monthly_rfm_snapshots(spark, awkward, str(tmp_path))
    monthly_rfm_snapshots(spark, awkward, str(tmp_path))
    history_df = monthly_rfm_snapshots(spark, awkward, str(tmp_path))

    assert_matches_sql(history_df, "monthly_rfm_snapshots", awkward)
    publish_markers = sorted(tmp_path.glob("rfm_history/*/_PUBLISHED"))
    assert [
        len(list(marker.parent.glob("snapshot_date=*"))) for marker in publish_markers
    ] == [4, 8]
