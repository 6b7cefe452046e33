"""Uplift model that predicts each trial customer's spend with and without the offer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    when,
)

from cardfolio.functions.money import round_money, zero_if_null, total
from cardfolio.model import OFFER
from cardfolio.operators.joins import lookup_join
from cardfolio.operators.regression import BINOMIAL, fit_linear_model
from cardfolio.plans.offer.trial import get_participants, get_trial_purchases
from cardfolio.plans.portfolio import (
    DEFAULT_ASSUMPTIONS,
    Assumptions,
    Portfolio,
    filter_trailing_window,
)
from cardfolio.sources.scratch import materialize, output_folder
from cardfolio.sources.tables import Source
from cardfolio.sources.versions import VersionedFolder

_FOLDS = 3

# Ridge penalty expressed as an equivalent number of customers, so its influence shrinks as the trial grows.
_PRIOR_CUSTOMERS = 20

# Baseline estimate of a customer's eligible spend. The model predicts a multiple of this value.
_BASELINE_SPEND_EXPR = "25 + 0.25 * eligible_spend + 0.08 * gross_spend"

# The spend multiple at even odds. Fitting the mean multiple as odds is more stable than using a log link.
_EVEN_MULTIPLE = 4

# Multiples this large are probably data entry errors, so they are damped logarithmically.
_DAMPED_MULTIPLE = 200

# Response features may modify the treatment effect; behavior features only predict spend. All have roughly unit scale.
_RESPONSE_FEATURES = {
    "spend_level": f"ln({_BASELINE_SPEND_EXPR}) - 5",
    "top_tier": "int(coalesce(stratum >= 5, false))",
    "low_tier": "int(coalesce(stratum <= 2, false))",
    "rate_gain": "coalesce(greatest(offered_pct - cashback_pct, 0), 0) - 1",
    "paid_less": "int(coalesce(cashback_pct < offered_pct, false))",
    "age": "if(customer_age BETWEEN 16 AND 100, (customer_age - 45) / 15, 0)",
    "young": "if(customer_age BETWEEN 16 AND 34, 1, 0)",
    "eligible_share": "4 * (eligible_purchases + 1) / (transactions + 3) - 1.3",
    "travel_share": "4 * (travel_purchases + 1) / (eligible_purchases + 4) - 1",
    "log_idle": "ln(idle + 7) - 4",
}
_BEHAVIOR_FEATURES = {
    "idle_years": "idle / 180",
    "log_purchases": "ln(1 + transactions) - 2",
    "log_recent": "ln(1 + recent_purchases) - 1",
    "no_purchases": "int(transactions = 0)",
    "open_share": "open_share",
    "no_account": "int(accounts = 0)",
    "late_start": "datediff(launch_date, first_launch) / 30",
}
_TREATMENT_FEATURES = {
    "offered_effect": "offered",
    **{f"{name}_effect": f"offered * {name}" for name in _RESPONSE_FEATURES},
}


def _build_member_features(
    portfolio: Portfolio, participants: DataFrame, first_launch: date | None
) -> DataFrame:
    """Build participant features from the 12 months before the first launch, or before the history ends if earlier."""
    cutoff_date = least(date_sub(lit(first_launch).cast("date"), 1), portfolio.as_of)
    amount = greatest("amount", lit(0))
    is_eligible = portfolio.is_eligible()
    sums = {
        "gross_spend": amount,
        "eligible_spend": when(is_eligible, amount),
        "eligible_purchases": is_eligible.cast("int"),
        "travel_purchases": (col("category") == "travel").cast("int"),
        "recent_purchases": (datediff(cutoff_date, "trnx_date") < 90).cast("int"),
    }
    history = portfolio.per_customer(
        portfolio.categorized(
            filter_trailing_window(portfolio.transactions, cutoff_date, 12)
        ),
        sums=sums,
    )
    prelaunch_accounts = portfolio.accounts.filter(
        coalesce(col("account_start_date") < first_launch, lit(True))
    )
    account_features = (
        lookup_join(
            prelaunch_accounts,
            portfolio.products,
            "product_code",
            spread_by="account_id",
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("accounts"),
            (1 - count_if(col("account_end_date") < first_launch) / count("*")).alias(
                "open_share"
            ),
            avg("cashback_pct").alias("cashback_pct"),
        )
    )
    feature_inputs = {
        "idle": coalesce(datediff(cutoff_date, "last_date"), lit(365)),
        "first_launch": lit(first_launch).cast("date"),
        "offered_pct": lit(portfolio.assume.rate_pct),
    }
    feature_exprs = {
        "usual": _BASELINE_SPEND_EXPR,
        **_RESPONSE_FEATURES,
        **_BEHAVIOR_FEATURES,
    }
    return (
        participants.join(
            portfolio.customers.select("customer_id", "customer_age"), "customer_id"
        )
        .join(history, "customer_id", "left")
        .join(account_features, "customer_id", "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in (*sums, "transactions", "accounts", "open_share")
            }
            | feature_inputs
        )
        .selectExpr(
            "customer_id",
            "arm",
            "transactions",
            *(f"double({sql}) AS {name}" for name, sql in feature_exprs.items()),
        )
    )


def _with_treatment_features(customers: DataFrame, treatment_expr: str) -> DataFrame:
    with_treatment = customers.withColumn("offered", expr(f"double({treatment_expr})"))
    return with_treatment.withColumns(
        {name: expr(sql) for name, sql in _TREATMENT_FEATURES.items()}
    )


def offer_targeting_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each trial customer's actual eligible spend and predicted spend with and without the offer.

    Target the customers with the highest uplift, ``spend_with - spend_without``. The model is log-linear in
    pre-trial features and their treatment interactions. Predictions are out-of-fold: customers are hashed into
    three folds, each scored by a model trained on the other two. The models are saved under ``targeting_model``.
    """
    portfolio = Portfolio(spark, source, assume)
    participants = get_participants(portfolio)
    actual_spend = (
        get_trial_purchases(portfolio, participants)
        .groupBy("customer_id")
        .agg(total("amount").alias("actual_spend"))
    )
    customers = materialize(
        _build_member_features(
            portfolio, participants, participants.agg(F.min("launch_date")).first()[0]
        )
        .join(actual_spend, "customer_id", "left")
        .withColumn("actual_spend", round_money(zero_if_null("actual_spend")))
        .withColumn("fold", pmod(F.hash("customer_id"), lit(_FOLDS)))
    )

    training_data = _with_treatment_features(customers, f"arm = '{OFFER}'")
    features = [*_RESPONSE_FEATURES, *_BEHAVIOR_FEATURES, *_TREATMENT_FEATURES]
    spend_multiple = _DAMPED_MULTIPLE * log1p(
        greatest("actual_spend", lit(0)) / col("usual") / _DAMPED_MULTIPLE
    )
    # More transactions make a customer's multiple less noisy. Their weight saturates so no customer dominates the fit.
    weight = expr("(transactions + 5) / (transactions + 100)") * (
        spend_multiple + _EVEN_MULTIPLE
    )
    label = spend_multiple / (spend_multiple + _EVEN_MULTIPLE)
    models = [
        fit_linear_model(
            training_data.filter(col("fold") != fold),
            features,
            label,
            BINOMIAL,
            weight,
            _PRIOR_CUSTOMERS,
        )
        for fold in range(_FOLDS)
    ]

    def save_models(path: str) -> None:
        for fold, model in enumerate(models):
            model.save(spark, f"{path}/fold_{fold}")

    VersionedFolder(spark, f"{output_folder(spark, output)}/targeting_model").publish(
        save_models
    )
    predicted_spend = (
        col("usual")
        * _EVEN_MULTIPLE
        * get(array(*(model.odds() for model in models)), "fold")
    )
    for name, treatment_expr in (("spend_without", "false"), ("spend_with", "true")):
        customers = _with_treatment_features(customers, treatment_expr).withColumn(
            name, predicted_spend
        )
    return customers.select(
        "customer_id", "arm", "actual_spend", "spend_without", "spend_with"
    )
