"""Fit small regression models with Spark ML and export them as SQL expressions.

The expressions score rows in generated code, so executors need neither vectors nor the model.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from matchmart.functions.ratios import clamp, logistic
from matchmart.sources.scratch import materialize_with_metrics

# Matches whose id is divisible by five are held out from training for model evaluation.
HOLDOUT_CONDITION = "match_id % 5 = 0"

_MIN_PROBABILITY = 0.001
_RIDGE = 1e-4


def fit_linear(train_df: DataFrame, label: str, features: Sequence[str]) -> str:
    """Fit a linear regression. The label, features and returned prediction are SQL expressions."""
    return _fit(train_df, label, features, "1", "gaussian", "coalesce(avg(label), 0)")


def fit_logistic(
    train_df: DataFrame, label: str, features: Sequence[str], weight: str = "1"
) -> str:
    """Fit a logistic regression and return SQL for P(``label``), strictly between 0 and 1."""
    base_log_odds = (
        "coalesce(ln((sum(label * weight) + 1) / (sum((1 - label) * weight) + 1)), 0)"
    )
    predictor = _fit(train_df, label, features, weight, "binomial", base_log_odds)
    return clamp(logistic(predictor), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)


def _fit(
    train_df: DataFrame,
    label: str,
    features: Sequence[str],
    weight: str,
    family: str,
    fallback_agg: str,
) -> str:
    """Return the fitted linear predictor, or the value of ``fallback_agg`` for a constant label."""
    feature_exprs = {f"x{i}": feature for i, feature in enumerate(features)}
    columns = {"label": label, "weight": weight, **feature_exprs}
    numeric_df, metrics = materialize_with_metrics(
        train_df.selectExpr(
            *(f"double({sql}) AS {name}" for name, sql in columns.items())
        ),
        varied="min(label) < max(label)",
        constant=fallback_agg,
    )
    if not metrics["varied"]:
        return f"({metrics['constant']!r}D)"
    features_df = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(numeric_df)
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE, tol=1e-4
    ).fit(features_df)
    terms = (
        f"{float(coefficient)!r}D * ({feature})"
        for coefficient, feature in zip(model.coefficients, features, strict=True)
    )
    return f"({model.intercept!r}D + {' + '.join(terms)})"
