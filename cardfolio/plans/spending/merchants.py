"""Merchant code catalog and transaction status rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from cardfolio.functions.dates import truncate_to_month
from cardfolio.functions.money import zero_if_null, safe_divide, total
from cardfolio.model import APPROVED, CHARGEBACK, DECLINED, DUPLICATE
from cardfolio.plans.portfolio import OTHER, Portfolio
from cardfolio.sources.tables import Source


def merchant_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return every code in the merchant table or in transactions, showing gaps in the category mapping.

    Unlisted codes use the most frequent description from their transactions.
    """
    portfolio = Portfolio(spark, source)
    description = col("merchant_code_description")
    frequency_order = when(description.isNotNull(), struct(-col("count"), description))
    observed_codes = (
        portfolio.transactions.filter(col("merchant_code").isNotNull())
        .groupBy("merchant_code", description)
        .count()
        .groupBy("merchant_code")
        .agg(
            min_by(description, frequency_order).alias("usual_wording"),
            F.sum("count").alias("transactions"),
            count(description).alias("wordings"),
        )
    )
    return observed_codes.join(
        portfolio.merchants.withColumn("listed", lit(True)), "merchant_code", "full"
    ).select(
        "merchant_code",
        col("listed").isNotNull().alias("listed"),
        coalesce("category", lit(OTHER)).alias("category"),
        when(col("listed"), description)
        .otherwise(col("usual_wording"))
        .alias("description"),
        zero_if_null("transactions").alias("transactions"),
        zero_if_null("wordings").alias("wordings"),
    )


def status_rates_by_merchant(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly status counts and rates per merchant code, showing what an approved-only baseline excludes."""
    statuses = {
        "approved": APPROVED,
        "declined": DECLINED,
        "chargebacks": CHARGEBACK,
        "duplicates": DUPLICATE,
    }
    status = col("status")
    settled_count = col("approved") + col("chargebacks")
    return (
        Portfolio(spark, source)
        .transactions.groupBy(
            "merchant_code", truncate_to_month("trnx_date").alias("trnx_month")
        )
        .agg(
            *(
                count_if(status == value).alias(name)
                for name, value in statuses.items()
            ),
            count_if(status.isNull() | ~status.isin(*statuses.values())).alias(
                "other_status"
            ),
            total("trnx_amt", where=status == CHARGEBACK).alias("chargeback_amount"),
        )
        .withColumn(
            "decline_rate", safe_divide("declined", settled_count + col("declined"))
        )
        .withColumn("chargeback_rate", safe_divide("chargebacks", settled_count))
    )
