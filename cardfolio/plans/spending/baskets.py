"""Market basket analysis of merchant codes."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    expr,
    size,
    sort_array,
    when,
)

from cardfolio.functions.dates import truncate_to_month
from cardfolio.operators.cooccurrence import shared_owner_counts
from cardfolio.operators.joins import lookup_join
from cardfolio.plans.portfolio import DEFAULT_ASSUMPTIONS, Assumptions, Portfolio
from cardfolio.session import get_shuffle_partitions
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source


def get_distinct_merchant_codes(
    portfolio: Portfolio, df: DataFrame, *group_cols: str
) -> DataFrame:
    """Materialize and return the distinct merchant codes per known customer and ``group_cols``."""
    account_codes = (
        df.filter(col("merchant_code").isNotNull())
        .select("account_id", "merchant_code", *group_cols)
        .distinct()
    )
    return materialize(
        account_codes.join(portfolio.owners, "account_id").drop("account_id").distinct()
    )


def merchant_affinity(
    spark: SparkSession, source: Source, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Find pairs of merchant codes used by the same customers, to show potential spillover from a category offer.

    A ``lift`` above 1 means that the pair shares more customers than expected by chance.
    """
    portfolio = Portfolio(spark, source, assume)
    customer_codes = get_distinct_merchant_codes(portfolio, portfolio.trailing())
    total_customers = customer_codes.agg(
        count_distinct("customer_id").cast("double")
    ).scalar()
    customers_per_code = customer_codes.groupBy("merchant_code").count()
    return (
        shared_owner_counts(customer_codes, "customer_id", "merchant_code")
        .toDF("code_a", "code_b", "customers_both")
        .filter("code_a < code_b")
        .join(customers_per_code.toDF("code_a", "customers_a"), "code_a")
        .join(customers_per_code.toDF("code_b", "customers_b"), "code_b")
        .select("code_a", "code_b", "customers_a", "customers_b", "customers_both")
        .withColumn(
            "lift",
            total_customers
            * col("customers_both")
            / expr("double(customers_a) * customers_b"),
        )
    )


def frequent_merchant_sets(
    spark: SparkSession, source: Source, support_pct: int = 1, min_baskets: int = 10
) -> DataFrame:
    """Mine frequent merchant code itemsets of any size with FP-Growth, as candidates for bundled offers.

    A basket holds one customer's codes for one month. An itemset is frequent if it appears in at
    least ``support_pct`` percent of the baskets and in at least ``min_baskets`` baskets.
    """
    portfolio = Portfolio(spark, source)
    basket_keys = ["customer_id", "trnx_month"]
    basket_items = get_distinct_merchant_codes(
        portfolio,
        portfolio.history().withColumn("trnx_month", truncate_to_month("trnx_date")),
        "trnx_month",
    )
    basket_count = basket_items.select(*basket_keys).distinct().count()
    min_count = max(min_baskets, -(-basket_count * support_pct // 100))

    # An infrequent code cannot be part of a frequent itemset, so drop those codes to bound the basket size.
    frequent_codes = (
        basket_items.groupBy("merchant_code").count().filter(col("count") >= min_count)
    )
    baskets = (
        lookup_join(
            basket_items, frequent_codes, "merchant_code", spread_by=basket_keys
        )
        .groupBy(*basket_keys)
        .agg(
            collect_list(when(col("count").isNotNull(), col("merchant_code"))).alias(
                "items"
            )
        )
    )
    # Subtract 0.5 to keep the threshold exact when FPGrowth multiplies by the basket count and rounds up.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(spark)
    )
    return (
        fp_growth.fit(materialize(baskets.select("items")))
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            array_join(sort_array("items"), "|").alias("merchant_codes"),
            size("items").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / basket_count).alias("support"),
        )
    )
