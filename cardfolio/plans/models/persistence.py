"""Customer transitions between monthly spend tiers, projected forward as a Markov chain."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    element_at,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from cardfolio.functions.arrays import vector_times_matrix
from cardfolio.functions.dates import truncate_to_month, calendar_months_between
from cardfolio.functions.money import zero_if_null
from cardfolio.operators.quantiles import with_quantile_scores
from cardfolio.plans.portfolio import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    Portfolio,
    filter_approved,
    filter_date_range,
)
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source


def count_tier_transitions(portfolio: Portfolio) -> DataFrame:
    """Count month-to-month transitions per ``from_tier`` and ``to_tier`` over the most recent complete months.

    A customer's tier in a month is the quantile score of their spend, or 0 if they have no positive spend.
    """
    months = portfolio.assume.months
    current_month = truncate_to_month(portfolio.as_of)
    start_exclusive = date_sub(add_months(current_month, -months), 1)
    end_inclusive = date_sub(current_month, 1)
    transactions = filter_date_range(
        filter_approved(portfolio.transactions), start_exclusive, end_inclusive
    )
    transactions = transactions.withColumn(
        "back", calendar_months_between("trnx_date", current_month)
    )

    monthly_amounts = {
        f"month_{lag}": when(col("back") == lag, col("amount"))
        for lag in range(months, 0, -1)
    }
    spend = materialize(
        portfolio.per_customer(transactions, sums=monthly_amounts).select(
            *monthly_amounts
        )
    )
    tiers = with_quantile_scores(
        spend,
        {name: when(col(name) > 0, col(name)) for name in monthly_amounts},
        portfolio.assume.bins,
    )
    transitions = [
        struct(zero_if_null(a).alias("from_tier"), zero_if_null(b).alias("to_tier"))
        for a, b in pairwise(monthly_amounts)
    ]

    # Customers with no transactions stay in tier 0 throughout, so only their count is needed.
    inactive = portfolio.customers.agg(
        lit(0), lit(0), (count("*") - spend.count()) * len(transitions)
    )
    active = tiers.select(inline(array(*transitions)), lit(1).alias("count"))
    return (
        active.union(inactive)
        .groupBy("from_tier", "to_tier")
        .agg(F.sum("count").alias("count"))
    )


def project_tier_transitions(
    transitions: DataFrame, num_tiers: int, num_steps: int
) -> DataFrame:
    """Compute transition probabilities for 1 to ``num_steps`` steps. A tier with no outgoing counts is absorbing."""
    all_tiers = sequence(lit(0), lit(num_tiers - 1))

    def build_transition_row(from_tier: Column) -> Column:
        counts = transform(
            all_tiers,
            lambda to_tier: zero_if_null(
                col("counts")[from_tier * num_tiers + to_tier]
            ).cast("double"),
        )
        row_total = aggregate(counts, lit(0.0), lambda acc, x: acc + x)
        return transform(
            counts,
            lambda n, to_tier: coalesce(
                try_divide(n, row_total), (to_tier == from_tier).cast("double")
            ),
        )

    def append_next_power(powers: Column, matrix: Column) -> Column:
        return array_append(
            powers,
            transform(
                element_at(powers, -1), lambda row: vector_times_matrix(row, matrix)
            ),
        )

    count_entry = struct(col("from_tier") * num_tiers + col("to_tier"), "count")
    powers = aggregate(
        array_repeat("step", num_steps - 1), array("step"), append_next_power
    )
    return (
        transitions.agg(map_from_entries(collect_list(count_entry)).alias("counts"))
        .select(
            transform(all_tiers, build_transition_row)
            .cast("array<array<double>>")
            .alias("step")
        )
        .select(posexplode(powers).alias("earlier_steps", "matrix"))
        .select(
            (col("earlier_steps") + 1).alias("months_ahead"),
            posexplode("matrix").alias("from_tier", "row"),
        )
        .select(
            "months_ahead",
            "from_tier",
            posexplode("row").alias("to_tier", "probability"),
        )
    )


def spend_tier_persistence(
    spark: SparkSession,
    source: Source,
    months_ahead: int = 12,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Project spend tier probabilities without an incentive, assuming the observed monthly transition rates hold."""
    return project_tier_transitions(
        count_tier_transitions(Portfolio(spark, source, assume)),
        assume.bins + 1,
        months_ahead,
    )
