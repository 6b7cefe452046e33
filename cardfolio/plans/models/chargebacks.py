"""Training and scoring for the chargeback risk model."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, hour, log, log1p, rint

from cardfolio.functions.money import zero_if_null, safe_divide
from cardfolio.model import APPROVED, CHARGEBACK
from cardfolio.operators.joins import lookup_join
from cardfolio.operators.regression import BINOMIAL, LinearModel, fit_linear_model
from cardfolio.plans.portfolio import Portfolio
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source
from cardfolio.sources.versions import VersionedFolder

_FEATURES = (
    "log_amount",
    "is_refund",
    "at_night",
    "over_ipv6",
    "without_ip",
    "merchant_lift",
    "account_lift",
)

# Pseudocount added to observed and expected chargebacks, to smooth short histories toward the portfolio rate.
_PRIOR_CHARGEBACKS = 2


def _quantize(value: Column) -> Column:
    """Round to the nearest 1/8, so any number of transactions aggregates to a small weighted table."""
    return rint(value * 8) / 8


def _flag(condition: Column) -> Column:
    return zero_if_null(condition.cast("int"))


@dataclass(frozen=True)
class ChargebackHistory:
    """Counts of settled transactions and chargebacks up to the cutoff, per merchant code and per account."""

    merchants: DataFrame
    accounts: DataFrame

    @classmethod
    def of(cls, history: DataFrame) -> ChargebackHistory:
        def count_by(key: str, prefix: str) -> DataFrame:
            counts = count("*").alias(f"{prefix}_rows"), count_if(
                "is_chargeback"
            ).alias(f"{prefix}_chargebacks")
            return materialize(history.groupBy(key).agg(*counts))

        return cls(
            count_by("merchant_code", "merchant"), count_by("account_id", "account")
        )

    @cached_property
    def base_rate(self) -> float:
        rate = safe_divide(F.sum("merchant_chargebacks"), F.sum("merchant_rows"))
        return self.merchants.agg(zero_if_null(rate)).first()[0]

    def with_features(self, transactions: DataFrame, are_history: bool) -> DataFrame:
        """Add the model features. Training rows (``are_history``) use leave-one-out counts to avoid target leakage."""

        def log_lift(prefix: str) -> Column:
            observed = col(f"{prefix}_chargebacks")
            settled_count = col(f"{prefix}_rows")
            if are_history:
                observed = observed - col("is_chargeback").cast("int")
                settled_count = settled_count - 1
            expected = settled_count * self.base_rate
            return _quantize(
                zero_if_null(
                    log(
                        (observed + _PRIOR_CHARGEBACKS)
                        / (expected + _PRIOR_CHARGEBACKS)
                    )
                )
            )

        with_account_stats = lookup_join(
            transactions, self.accounts, "account_id", spread_by="id"
        )
        return lookup_join(
            with_account_stats, self.merchants, "merchant_code", spread_by="id"
        ).withColumns(
            {
                "log_amount": _quantize(log1p(F.abs(zero_if_null("trnx_amt")))),
                "is_refund": _flag(col("trnx_amt") < 0),
                "at_night": _flag(hour("trx_timestamp") < 6),
                "over_ipv6": _flag(col("ip_address").contains(":")),
                "without_ip": _flag(col("ip_address").isNull()),
                "merchant_lift": log_lift("merchant"),
                "account_lift": log_lift("account"),
            }
        )


def train_chargeback_model(history: DataFrame, path: str) -> None:
    """Fit the model on transactions labeled with ``is_chargeback``; save it with the merchant and account counts."""
    stats = ChargebackHistory.of(history)
    training_df = materialize(
        stats.with_features(history, are_history=True)
        .groupBy("is_chargeback", *_FEATURES)
        .count()
    )
    model = fit_linear_model(
        training_df, _FEATURES, col("is_chargeback"), BINOMIAL, weight=col("count")
    )
    model.save(history.sparkSession, f"{path}/coefficients")
    stats.merchants.write.parquet(f"{path}/merchants")
    stats.accounts.write.parquet(f"{path}/accounts")


def with_chargeback_risk(transactions: DataFrame, path: str) -> DataFrame:
    """Score transactions with the model saved at ``path``, adding a ``risk`` column."""
    spark = transactions.sparkSession
    stats = ChargebackHistory(
        spark.read.parquet(f"{path}/merchants"), spark.read.parquet(f"{path}/accounts")
    )
    risk = LinearModel.load(spark, f"{path}/coefficients").predict()
    return stats.with_features(transactions, are_history=False).select(
        *transactions.columns, risk.alias("risk")
    )


def chargeback_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict the chargeback probability of each settled transaction after the cutoff, so its cashback can be held.

    A logistic regression is trained on the amount, the hour, the IP address and the chargeback history
    of the merchant code and the account. It is saved with that history under ``chargeback_model``.
    """
    portfolio = Portfolio(spark, source)
    settled = portfolio.transactions.filter(col("status").isin(APPROVED, CHARGEBACK))
    settled = settled.withColumn("is_chargeback", col("status") == CHARGEBACK)
    is_holdout = col("trnx_date") > date_sub(portfolio.as_of, horizon_days)

    model_versions = VersionedFolder(
        spark, f"{output_folder(spark, output)}/chargeback_model"
    )
    path = model_versions.publish(
        partial(train_chargeback_model, settled.filter(~is_holdout))
    )
    return with_chargeback_risk(settled.filter(is_holdout), path).select(
        "id", "is_chargeback", "risk"
    )
