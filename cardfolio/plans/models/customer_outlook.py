"""Per-customer predictions of lapse (churn) risk and baseline spend, assuming no offer is made."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from cardfolio.functions.money import round_money, zero_if_null, safe_divide
from cardfolio.operators.regression import (
    BINOMIAL,
    GAUSSIAN,
    LinearModel,
    fit_linear_model,
)
from cardfolio.plans.portfolio import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    Portfolio,
    filter_approved,
    filter_date_range,
)
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source
from cardfolio.sources.versions import VersionedFolder

_DAYS_PER_YEAR = 365

# Customers with annual spend below this get roughly equal sample weights in the spend model.
_MODEST_SPEND = 100

# Pseudocount added to both periods of the seasonal ratio.
_PRIOR_PURCHASES = 100

_ACTIVITY_FEATURES = (
    "idle_years",
    "log_idle",
    "log_known",
    "log_year",
    "log_half",
    "log_quarter",
    "log_weeks",
    "open_share",
)
_SPEND_FEATURES = (
    "gross_spend",
    "live_spend",
    "live_target_spend",
    "quarter_spend",
    "liveliness",
)


def _compute_open_account_shares(accounts: DataFrame, origins: Column) -> DataFrame:
    """Compute, per customer and forecast origin, the share of accounts opened by that date that were still open."""
    origin = col("origin")
    return (
        accounts.withColumn("origin", explode(origins))
        .filter(coalesce(col("account_start_date") <= origin, lit(True)))
        .groupBy("customer_id", "origin")
        .agg(
            (1 - count_if(col("account_end_date") <= origin) / count("*")).alias(
                "open_share"
            )
        )
    )


def build_customer_examples(
    portfolio: Portfolio, purchases: DataFrame, horizon_days: int
) -> DataFrame:
    """Build each customer's features and labels at two forecast origins, in one pass over the purchases.

    One origin is the cutoff, ``horizon_days`` before the reporting date. The other is a further
    ``horizon_days`` earlier, so its labels are known by the cutoff; those rows are flagged ``is_training``.
    Features cover the year up to the origin, and only customers with a purchase in that year are included.
    ``purchases`` must have a ``target`` column: the part of each amount to forecast.
    """
    cutoff = date_sub(portfolio.as_of, horizon_days)
    origins = array(date_sub(cutoff, horizon_days), cutoff)
    past_filter = "FILTER (WHERE ago >= 0)"
    future_filter = "FILTER (WHERE ago < 0)"
    # Measure name -> (account-level SQL aggregate, customer-level rollup function).
    measures = {
        "idle": (f"min(ago) {past_filter}", F.min),
        "known": (f"max(ago) {past_filter}", F.max),
        "in_year": (f"count(*) {past_filter}", F.sum),
        "in_half": ("count_if(ago BETWEEN 0 AND 179)", F.sum),
        "in_quarter": ("count_if(ago BETWEEN 0 AND 89)", F.sum),
        "weeks": (f"bit_or(shiftleft(1L, int(ago div 7))) {past_filter}", bit_or),
        "gross_spend": (f"sum(abs(amount)) {past_filter}", F.sum),
        "quarter_spend": (
            "sum(abs(amount)) FILTER (WHERE ago BETWEEN 0 AND 89)",
            F.sum,
        ),
        "target_spend": (f"sum(target) {past_filter}", F.sum),
        "next_purchases": (f"count(*) {future_filter}", F.sum),
        "next_spend": (f"sum(target) {future_filter}", F.sum),
    }
    totals = (
        filter_date_range(
            purchases, date_sub(cutoff, horizon_days + _DAYS_PER_YEAR), portfolio.as_of
        )
        .withColumn("origin", explode(origins))
        .withColumn("ago", datediff("origin", "trnx_date"))
        .filter(col("ago").between(-horizon_days, _DAYS_PER_YEAR - 1))
        .groupBy("account_id", "origin")
        .agg(*(expr(sql).alias(name) for name, (sql, _) in measures.items()))
        .join(portfolio.owners, "account_id")
        .groupBy("customer_id", "origin")
        .agg(*(agg_func(name).alias(name) for name, (_, agg_func) in measures.items()))
        .filter("in_year > 0")
    )
    open_share = coalesce("open_share", lit(1.0))
    activity_score = open_share * exp(-col("idle") / horizon_days)
    return totals.join(
        _compute_open_account_shares(portfolio.accounts, origins),
        ["customer_id", "origin"],
        "left",
    ).select(
        "customer_id",
        (col("origin") < cutoff).alias("is_training"),
        (col("idle") / _DAYS_PER_YEAR).alias("idle_years"),
        log1p("idle").alias("log_idle"),
        log1p("known").alias("log_known"),
        log1p("in_year").alias("log_year"),
        log1p("in_half").alias("log_half"),
        log1p("in_quarter").alias("log_quarter"),
        log(bit_count("weeks")).alias("log_weeks"),
        open_share.alias("open_share"),
        activity_score.alias("liveliness"),
        "gross_spend",
        zero_if_null("quarter_spend").alias("quarter_spend"),
        (activity_score * col("gross_spend")).alias("live_spend"),
        (activity_score * zero_if_null("target_spend")).alias("live_target_spend"),
        (col("next_purchases") == 0).alias("lapsed"),
        round_money(zero_if_null("next_spend")).alias("actual_spend"),
    )


def _save_model(
    model: LinearModel, spark: SparkSession, output: str | None, name: str
) -> None:
    VersionedFolder(spark, f"{output_folder(spark, output)}/{name}").publish(
        partial(model.save, spark)
    )


def lapse_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each active customer's probability of making no purchase within ``horizon_days`` after the cutoff.

    For customers likely to lapse, an incentive supports retention instead of subsidizing existing spend.
    The logistic regression model is saved under ``lapse_model``.
    """
    portfolio = Portfolio(spark, source)
    purchases = filter_approved(portfolio.transactions).withColumn(
        "target", col("amount")
    )
    examples = build_customer_examples(portfolio, purchases, horizon_days)
    examples = materialize(
        examples.select("customer_id", "is_training", "lapsed", *_ACTIVITY_FEATURES)
    )
    model = fit_linear_model(
        examples.filter("is_training"), _ACTIVITY_FEATURES, col("lapsed"), BINOMIAL
    )
    _save_model(model, spark, output, "lapse_model")
    return examples.filter("NOT is_training").select(
        "customer_id", "lapsed", model.predict().alias("lapse_probability")
    )


def _compute_seasonal_factor(portfolio: Portfolio, horizon_days: int) -> float:
    """Compute the ratio of forecast-period to training-period purchase counts, one year earlier.

    Counts are used instead of amounts because a few large purchases would mask the seasonality.
    The ratio is 1 unless the history covers both periods, and shrinks toward 1 when there are few purchases.
    """
    prior_year_cutoff = date_sub(portfolio.as_of, horizon_days + _DAYS_PER_YEAR)
    start = date_sub(prior_year_cutoff, horizon_days)
    day = col("trnx_date")
    forecast_count = count_if(day > prior_year_cutoff)
    training_count = count_if((day > start) & (day <= prior_year_cutoff))
    ratio = when(
        F.min(day) <= start,
        safe_divide(
            forecast_count + _PRIOR_PURCHASES, training_count + _PRIOR_PURCHASES
        ),
    )
    prior_year_purchases = filter_date_range(
        portfolio.history(),
        date_sub(start, 7),
        date_add(prior_year_cutoff, horizon_days),
    )
    return prior_year_purchases.agg(coalesce(ratio, lit(1.0))).first()[0]


def customer_baseline_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    horizon_days: int = 90,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Predict each active customer's eligible spend within ``horizon_days`` after the cutoff.

    This is the baseline that cashback would cannibalize. The model is linear in past spend,
    discounted for inactivity and closed accounts. Customers are weighted inversely to their spend,
    so a corporate account does not dominate the fit. The model is scaled by last year's seasonal change
    from the training period to the forecast period, and saved under ``baseline_model``.
    """
    portfolio = Portfolio(spark, source, assume)
    purchases = portfolio.categorized(
        filter_approved(portfolio.transactions)
    ).withColumn("target", when(portfolio.is_eligible(), col("amount")))
    examples = materialize(build_customer_examples(portfolio, purchases, horizon_days))
    weight = safe_divide(lit(_MODEST_SPEND), col("gross_spend") + _MODEST_SPEND)
    fitted = fit_linear_model(
        examples.filter("is_training"),
        _SPEND_FEATURES,
        col("actual_spend"),
        GAUSSIAN,
        weight,
    )
    model = fitted.scaled(_compute_seasonal_factor(portfolio, horizon_days))
    _save_model(model, spark, output, "baseline_model")
    return examples.filter("NOT is_training").select(
        "customer_id",
        "actual_spend",
        greatest(model.predict(), lit(0.0)).alias("predicted_spend"),
    )
