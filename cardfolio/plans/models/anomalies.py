"""Anomaly detection for transactions that deviate from their account's usual behavior."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    nullif,
    posexplode,
    rint,
    sqrt,
    struct,
    when,
)

from cardfolio.functions.labels import UNKNOWN, five_digit_zip, zip_region
from cardfolio.functions.money import zero_if_null, safe_divide
from cardfolio.operators.joins import lookup_join
from cardfolio.plans.portfolio import Portfolio, filter_approved
from cardfolio.sources.scratch import materialize
from cardfolio.sources.tables import Source

_CATEGORICAL_FEATURES = ("merchant", "hours", "place")
_MOMENTS = ("sizes", "size_sum", "size_squares")

# Weight of the portfolio-wide prior, in transactions, so even an account's first transaction can be scored.
_PRIOR_TRANSACTIONS = 2

# A feature value is rare for an account if it occurs in at most this share of the account's other transactions.
_RARE_SHARE_THRESHOLD = 0.02

# Score added for each rare feature value, on the same scale as the amount z-score.
_RARE_FEATURE_SCORE = 1.5

# Log amounts are scaled to integer hundredths, so sums are exact regardless of aggregation order.
_LOG_SCALE = 100

# Floor on the standard deviation, so an account with constant amounts is not flagged over a few cents.
_MIN_STDDEV = 0.5 * _LOG_SCALE


def _build_transaction_features(portfolio: Portfolio) -> DataFrame:
    """Return approved transactions with their scaled log amount (``size``) and nullable, low-cardinality features."""
    transactions = filter_approved(portfolio.transactions).filter(
        col("account_id").isNotNull()
    )
    listed_codes = portfolio.merchants.selectExpr(
        "merchant_code", "merchant_code AS listed_code"
    )
    return lookup_join(
        transactions, listed_codes, "merchant_code", spread_by="id"
    ).withColumns(
        {
            "size": rint(log1p(F.abs("trnx_amt")) * _LOG_SCALE).cast("bigint"),
            "merchant": when(
                col("merchant_code").isNotNull(),
                coalesce("listed_code", lit("(unlisted)")),
            ),
            "hours": floor(hour("trx_timestamp") / 6).cast("string"),
            "place": nullif(
                zip_region(five_digit_zip(col("location_zipcode"))), lit(UNKNOWN)
            ),
        }
    )


def _aggregate_feature_stats(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count ``n`` and the log-amount moments per account, feature and value."""
    # Keep the log amount on the first feature's row only, to avoid double counting after the explode.
    log_amount = when(col("trait") == 0, col("size").cast("decimal(8,0)"))
    return (
        transactions.select(
            "account_id",
            "size",
            posexplode(array(*_CATEGORICAL_FEATURES)).alias("trait", "value"),
        )
        .groupBy("account_id", "trait", "value")
        .agg(
            F.count("*").alias("n"),
            F.count(log_amount).alias("sizes"),
            F.sum(log_amount).alias("size_sum"),
            F.sum(log_amount * log_amount).alias("size_squares"),
        )
    )


def _build_account_profiles(feature_stats: DataFrame) -> DataFrame:
    """Build one bounded-size row per account with its log-amount moments and its rare values for each feature."""

    def collect_rare_values(index: int) -> Column:
        value_stats = when(
            (col("trait") == index) & col("value").isNotNull(),
            struct("value", "n", "share"),
        )
        smoothed_total = F.sum(value_stats["n"]) - 1 + _PRIOR_TRANSACTIONS
        return F.filter(
            collect_list(value_stats),
            lambda x: x["n"] - 1 + _PRIOR_TRANSACTIONS * x["share"]
            <= _RARE_SHARE_THRESHOLD * smoothed_total,
        )["value"]

    # Each window partition holds only one row per feature value.
    share = safe_divide(
        F.sum("n") - 1, F.sum(F.sum("n")).over(Window.partitionBy("trait")) - 1
    )
    shares = materialize(
        feature_stats.dropna(subset="value")
        .groupBy("trait", "value")
        .agg(share.alias("share"))
    )
    return (
        lookup_join(feature_stats, shares, ["trait", "value"], spread_by="account_id")
        .groupBy("account_id")
        .agg(
            *(F.sum(name).alias(name) for name in _MOMENTS),
            *(
                collect_rare_values(index).alias(f"rare_{feature}")
                for index, feature in enumerate(_CATEGORICAL_FEATURES)
            ),
        )
    )


def _amount_z_score(global_moments: Row) -> Column:
    """Return the leave-one-out z-score of the log amount, with account statistics shrunk toward the portfolio's."""
    log_amount = col("size")

    def leave_one_out(
        count: Column, value_sum: Column, sum_squares: Column
    ) -> tuple[Column, Column, Column]:
        mean = safe_divide(value_sum - log_amount, count - 1)
        return (
            count - 1,
            mean,
            safe_divide(sum_squares - log_amount * log_amount, count - 1) - mean * mean,
        )

    other_count, account_mean, account_variance = leave_one_out(*map(col, _MOMENTS))
    _, global_mean, global_variance = leave_one_out(
        *(lit(float(moment or 0)) for moment in global_moments)
    )

    def shrink(estimate: Column, prior: Column) -> Column:
        return (other_count * zero_if_null(estimate) + _PRIOR_TRANSACTIONS * prior) / (
            other_count + _PRIOR_TRANSACTIONS
        )

    variance = greatest(shrink(account_variance, global_variance), lit(_MIN_STDDEV**2))
    return when(
        log_amount.isNotNull(),
        (log_amount - shrink(account_mean, global_mean)) / sqrt(variance),
    )


def unusual_transactions(
    spark: SparkSession, source: Source, threshold: float = 4.5
) -> DataFrame:
    """Return approved transactions to review before they enter the baseline, with an anomaly score and reasons.

    Each is compared with all other approved transactions of its account; the fewer there are, the more weight
    the portfolio-wide prior gets. The score is the amount z-score (``amount_z``) floored at 0, plus 1.5 each
    for a merchant code, six-hour time bucket or zip region that is rare for the account.
    """
    portfolio = Portfolio(spark, source)
    transactions = _build_transaction_features(portfolio)
    account_owners = portfolio.accounts.select("account_id", "customer_id")
    feature_stats = materialize(_aggregate_feature_stats(transactions))
    profiles = _build_account_profiles(feature_stats).join(
        account_owners, "account_id", "left"
    )
    rare_flags = {
        feature: array_contains(f"rare_{feature}", col(feature))
        for feature in _CATEGORICAL_FEATURES
    }
    rare_count = sum(zero_if_null(flag.cast("int")) for flag in rare_flags.values())
    reasons = {"amount": col("amount_z") >= _RARE_FEATURE_SCORE, **rare_flags}
    return (
        lookup_join(transactions, materialize(profiles), "account_id", spread_by="id")
        .withColumn(
            "amount_z", _amount_z_score(feature_stats.groupBy().sum(*_MOMENTS).first())
        )
        .withColumn(
            "score",
            greatest(zero_if_null("amount_z"), lit(0))
            + _RARE_FEATURE_SCORE * rare_count,
        )
        .filter(col("score") >= threshold)
        .select(
            *(
                "id",
                "account_id",
                "customer_id",
                "trnx_date",
                "merchant_code",
                "trnx_amt",
                "amount_z",
                "score",
            ),
            concat_ws(
                ",", *(when(condition, name) for name, condition in reasons.items())
            ).alias("reasons"),
        )
    )
