"""Customer counts and spend by place of residence, age and marital status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, lit

from cardfolio.functions.labels import UNKNOWN, age_band, normalize_label
from cardfolio.functions.money import zero_if_null, total
from cardfolio.operators.subtotals import rollup_levels
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.plans.scoring import HIGH, build_customer_segments
from cardfolio.sources.tables import Source


def regional_segments(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Aggregate active customers, high-value customers and spend by country, state and city, with subtotals.

    ``geo_level`` is 3 for a city, 2 for a state, 1 for a country and 0 for the grand total.
    """
    portfolio = Portfolio(spark, source, assume)
    geo_cols = ["country", "state", "city"]
    city_totals = (
        build_customer_segments(portfolio)
        .join(portfolio.customers, "customer_id")
        .groupBy(*geo_cols)
        .agg(
            count("*").alias("customers"),
            count_if(col("segment") == HIGH).alias("high_customers"),
            total("spend").alias("spend"),
        )
    )
    return rollup_levels(
        city_totals,
        geo_cols,
        "geo_level",
        zero_if_null(F.sum("customers")).alias("customers"),
        zero_if_null(F.sum("high_customers")).alias("high_customers"),
        total("spend").alias("spend"),
    )


def demographic_spend_cube(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Build a spend cube over age band, marital status and category to profile the offer's audience.

    Rolled-up dimensions are null in subtotal rows.
    """
    portfolio = Portfolio(spark, source, assume)
    demographics = portfolio.customers.select(
        "customer_id",
        age_band(col("customer_age")).alias("age_band"),
        coalesce(normalize_label(col("marital_status")), lit(UNKNOWN)).alias(
            "marital_status"
        ),
    )
    measures = [
        F.sum("transactions").alias("transactions"),
        total("spend").alias("spend"),
    ]
    # Customer counts are additive across age band and marital status; only the category subtotal needs deduplication.
    base_totals = (
        portfolio.per_customer(
            portfolio.categorized(portfolio.trailing()), ["category"]
        )
        .join(demographics, "customer_id")
        .withColumn("category", explode(array("category", lit(None))))
        .groupBy("customer_id", "age_band", "marital_status", "category")
        .agg(*measures)
        .groupBy("age_band", "marital_status", "category")
        .agg(count("*").alias("customers"), *measures)
    )
    grouping_sets = [
        ["age_band", "marital_status"],
        ["age_band"],
        ["marital_status"],
        [],
    ]
    return base_totals.groupingSets(
        [[*group_cols, "category"] for group_cols in grouping_sets],
        "age_band",
        "marital_status",
        "category",
    ).agg(F.sum("customers").alias("customers"), *measures)
