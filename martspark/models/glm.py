"""Generalized linear models, fitted with MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_L2_PENALTY = 1e-3

# Floating-point sums vary slightly with row order. Rounding keeps the weights reproducible.
_WEIGHT_DECIMALS = 6


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression, or return the smoothed base rate if ``label`` is constant."""
    row_count, positive_count = training_df.selectExpr(
        "count(*)", f"count_if({label})"
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    return F.expr(
        f"1 / (1 + exp(-({_fit_linear_predictor(training_df, features, label, 'binomial')})))"
    )


def fit_poisson_regression(
    training_df: DataFrame, features: Sequence[str], label: str, fallback: str
) -> Column:
    """Fit a Poisson regression, or return the ``fallback`` column if ``label`` is constant."""
    if not training_df.selectExpr(f"min({label}) < max({label})").first()[0]:
        return F.col(fallback)
    return F.expr(
        f"exp({_fit_linear_predictor(training_df, features, label, 'poisson')})"
    )


def _fit_linear_predictor(
    training_df: DataFrame, features: Sequence[str], label: str, family: str
) -> str:
    examples = training_df.select(
        array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features"),
        F.expr(f"cast({label} AS double) AS label"),
    )
    fitted_model = GeneralizedLinearRegression(family=family, regParam=_L2_PENALTY).fit(
        examples
    )
    weights = [fitted_model.intercept, *fitted_model.coefficients]
    return " + ".join(
        f"{weight:.{_WEIGHT_DECIMALS}f}D * ({feature})"
        for weight, feature in zip(weights, ["1", *features], strict=True)
    )
