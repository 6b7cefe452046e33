"""Recommendations of merchant codes a customer has not used yet, where cashback would drive incremental spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, format_string, log, row_number

from cardfolio.functions.money import zero_if_null
from cardfolio.operators.cooccurrence import shared_owner_counts
from cardfolio.operators.joins import expand_rows, lookup_join
from cardfolio.operators.ranking import with_global_index
from cardfolio.plans.portfolio import Portfolio
from cardfolio.plans.spending.baskets import get_distinct_merchant_codes
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source

# Pseudocount added to a pair's observed and expected customer counts, so low-support pairs have little effect.
_PRIOR_CUSTOMERS = 10

# Log values are scaled to integer millionths, so sums are exact regardless of aggregation order.
_LOG_SCALE = 1_000_000


def _rank_by_popularity(
    merchants: DataFrame, used_codes: DataFrame, customer_count: int
) -> DataFrame:
    """Return each listed code with the log of its customer share (``base``) and its popularity rank (``place``)."""
    popularity = merchants.join(
        used_codes.groupBy("merchant_code").count(), "merchant_code", "left"
    ).select(
        "merchant_code",
        (log((zero_if_null("count") + 0.5) / (customer_count + 1)) * _LOG_SCALE)
        .cast("bigint")
        .alias("base"),
        format_string(
            "%019d%s", customer_count - zero_if_null("count"), "merchant_code"
        ).alias("order"),
    )
    return materialize(
        with_global_index(materialize(popularity), "order", "place").drop("order")
    )


def _compute_pairwise_lift(interactions: DataFrame) -> DataFrame:
    """Compute the log lift (``weight``) of each ordered pair of codes (``place``, ``other``) that share a customer.

    A pair's expected count is proportional to each code's total co-occurrence count. This keeps customers
    who use many codes from inflating the lift of every pair.
    """
    pair_counts = shared_owner_counts(interactions, "customer_id", "place").filter(
        "item_a != item_b"
    )
    symmetric_pairs_expr = "stack(2, item_a, item_b, item_b, item_a) AS (place, other)"
    pairs = materialize(
        pair_counts.selectExpr(symmetric_pairs_expr, "double(owners) AS owners")
    )
    marginals = pairs.groupBy("place").agg(F.sum("owners").alias("pairings"))
    expected = (
        col("pairings") * col("other_pairings") / pairs.agg(F.sum("owners")).scalar()
    )
    lift = (col("owners") + _PRIOR_CUSTOMERS) / (expected + _PRIOR_CUSTOMERS)
    joined = pairs.join(marginals, "place").join(
        marginals.toDF("other", "other_pairings"), "other"
    )
    return materialize(
        joined.select(
            "place", "other", (log(lift) * _LOG_SCALE).cast("bigint").alias("weight")
        )
    )


def _generate_candidates(interactions: DataFrame, picks: int) -> DataFrame:
    """Return the unused codes that could rank in each customer's top ``picks``, with summed log lift as ``weight``.

    Codes with no co-occurrence signal are ranked by popularity alone, so it is enough to consider the
    ``picks`` most popular codes, plus one for each code that the customer already uses or has a negative weight for.
    """
    contributions = lookup_join(
        interactions,
        _compute_pairwise_lift(interactions),
        "place",
        "inner",
        spread_by="customer_id",
    )
    related = contributions.groupBy("customer_id", col("other").alias("place")).agg(
        F.sum("weight").alias("weight")
    )
    related = materialize(
        related.join(interactions, ["customer_id", "place"], "left_anti")
    )
    overfetch_counts = (
        interactions.union(related.filter("weight < 0").drop("weight"))
        .groupBy("customer_id")
        .count()
    )
    popular = expand_rows(overfetch_counts, picks + col("count"), "place").selectExpr(
        "customer_id", "place", "0L AS weight"
    )
    candidates = related.union(
        popular.join(interactions, ["customer_id", "place"], "left_anti")
    )
    return candidates.groupBy("customer_id", "place").agg(
        F.sum("weight").alias("weight")
    )


def merchant_recommendations(
    spark: SparkSession, source: Source, picks: int = 3, horizon_days: int = 90
) -> DataFrame:
    """Recommend the top ``picks`` listed merchant codes that each customer has not used, ranked by score.

    Only purchases up to the cutoff are used. As in naive Bayes, a code's score is its log popularity plus its
    log lift with each of the customer's codes. Lifts stay in a DataFrame to scale to any number of codes.
    """
    portfolio = Portfolio(spark, source)
    history = portfolio.history().filter(
        col("trnx_date") <= date_sub(portfolio.as_of, horizon_days)
    )
    used_codes = get_distinct_merchant_codes(
        portfolio,
        lookup_join(
            history, portfolio.merchants, "merchant_code", "left_semi", spread_by="id"
        ),
    )
    catalog = _rank_by_popularity(
        portfolio.merchants,
        used_codes,
        used_codes.select("customer_id").distinct().count(),
    )
    interactions = lookup_join(
        used_codes, catalog, "merchant_code", "inner", spread_by="customer_id"
    ).select("customer_id", "place")

    candidates = materialize(_generate_candidates(materialize(interactions), picks))
    candidates = lookup_join(
        candidates, catalog, "place", "inner", spread_by="customer_id"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "place")
    return (
        candidates.withColumn("score", (col("base") + col("weight")) / _LOG_SCALE)
        .select(
            "customer_id",
            row_number().over(rank_window).alias("pick_no"),
            "merchant_code",
            "score",
        )
        .filter(col("pick_no") <= picks)
    )
