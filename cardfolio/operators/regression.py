"""Generalized linear models that are fitted by MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, least, lit

from cardfolio.sources.tables import literal_rows

BINOMIAL = "binomial"
GAUSSIAN = "gaussian"

_INTERCEPT = "(intercept)"
_MODEL_SCHEMA = "family string, term string, coefficient double"

# Log-odds magnitude at which the probability is effectively 0 or 1.
_SATURATED_LOG_ODDS = 40.0


@dataclass(frozen=True)
class LinearModel:
    """A logistic (binomial) or least-squares (Gaussian) model over named feature columns."""

    family: str
    intercept: float
    weights: Mapping[str, float]

    def _linear(self) -> Column:
        return sum(
            (weight * col(name) for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )

    def predict(self) -> Column:
        return (
            1 / (1 + exp(-self._linear()))
            if self.family == BINOMIAL
            else self._linear()
        )

    def odds(self) -> Column:
        """Return a logistic model's predicted odds, clipped to stay positive and finite."""
        return exp(
            greatest(
                least(self._linear(), lit(_SATURATED_LOG_ODDS)),
                lit(-_SATURATED_LOG_ODDS),
            )
        )

    def scaled(self, factor: float) -> LinearModel:
        weights = {name: weight * factor for name, weight in self.weights.items()}
        return LinearModel(self.family, self.intercept * factor, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        terms = {_INTERCEPT: self.intercept, **self.weights}
        literal_rows(
            spark, _MODEL_SCHEMA, [(self.family, *term) for term in terms.items()]
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        rows = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        terms = {row.term: row.coefficient for row in rows}
        return cls(rows[0].family, terms.pop(_INTERCEPT), terms)


def fit_linear_model(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    family: str,
    weight: Column | None = None,
    prior_strength: float = 0,
) -> LinearModel:
    """Fit a generalized linear model in a few passes over ``training_df``. Features must be non-null.

    Returns an intercept-only model if the input is empty or all labels are equal. Coefficients
    are rounded so that floating-point summation order across tasks does not affect predictions.
    A small ridge penalty is always applied; ``prior_strength`` adds further regularization,
    expressed as an equivalent number of training examples.
    """
    labelled = training_df.select(
        *feature_cols,
        label.cast("double").alias("label"),
        lit(1 if weight is None else weight).alias("weight"),
    )
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(labelled)
    assembled = assembled.select("features", "label", "weight").persist()
    try:
        min_label, max_label, row_count = assembled.agg(
            F.min("label"), F.max("label"), count("*")
        ).first()
        if min_label == max_label:
            constant = max_label or 0.0
            return LinearModel(
                family,
                (
                    (2 * constant - 1) * _SATURATED_LOG_ODDS
                    if family == BINOMIAL
                    else constant
                ),
                {},
            )
        reg_param = 1e-4 + prior_strength / row_count
        model = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=reg_param, tol=1e-4
        ).fit(assembled)
    finally:
        assembled.unpersist()
    intercept, *weights = (
        round(float(f"{value:.5g}"), 9)
        for value in (model.intercept, *model.coefficients)
    )
    return LinearModel(family, intercept, dict(zip(feature_cols, weights)))
