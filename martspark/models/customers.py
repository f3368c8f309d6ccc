"""Customer churn and value predictions based on purchase recency and frequency.

Both models have a horizon of one at-risk period. They are trained on the latest such period that
had ended by the cutoff, with features as of its start and labels from the purchases made during it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.functions.money import round_to_cents
from martspark.models.glm import fit_poisson_regression, fit_logistic_regression
from martspark.plans.dimensions import get_current_versions
from martspark.plans.model import SalesModel
from martspark.runtime import materialize

# Prior weight, in baskets, for smoothing a customer's average basket towards the typical one.
_PRIOR_BASKETS = 2


def churn_prediction(model: SalesModel, cutoff: date | None = None) -> DataFrame:
    """Predict each customer's probability of making no purchase in the period after ``cutoff``.

    The cutoff defaults to one period before the as-of date, so that ``churned`` is known.
    """
    training_df, scoring_df = _build_snapshots(model, cutoff)
    probability = fit_logistic_regression(
        training_df, _build_feature_exprs(model), "later_days = 0"
    )
    return scoring_df.select(
        "customer_id",
        "days_since_purchase",
        F.expr("later_days = 0 AS churned"),
        probability.alias("churn_probability"),
    )


def customer_value_prediction(
    model: SalesModel, cutoff: date | None = None
) -> DataFrame:
    """Predict each customer's revenue in the period after ``cutoff``.

    The prediction is the expected number of purchase days times the expected basket value per day.
    If the training label is constant, the last period's number of purchase days is carried forward.
    """
    training_df, scoring_df = _build_snapshots(model, cutoff)
    predicted_days = fit_poisson_regression(
        training_df, _build_feature_exprs(model), "later_days", fallback="recent_days"
    )
    capped_days = F.least(predicted_days, F.lit(model.settings.at_risk_days))
    log_basket = "cast(log1p(greatest(revenue, 0) / purchase_days) AS decimal(18, 9))"
    typical_basket = scoring_df.selectExpr(f"expm1(avg({log_basket}))").scalar()
    expected_basket = (
        F.expr("greatest(revenue, 0)") + _PRIOR_BASKETS * typical_basket
    ) / (F.col("purchase_days") + _PRIOR_BASKETS)
    return scoring_df.select(
        "customer_id",
        "prior_revenue",
        "actual_revenue",
        (capped_days * expected_basket).alias("predicted_revenue"),
    )


def _build_feature_exprs(model: SalesModel) -> list[str]:
    """Return the SQL expressions for the recency, frequency and tenure features.

    Frequency and tenure look back only one period, so they are comparable across both snapshots.
    """
    tenure = f"least(days_since_first, {model.settings.at_risk_days})"
    return ["sqrt(days_since_purchase)", "log1p(recent_days)", f"log1p({tenure})"]


def _build_snapshots(
    model: SalesModel, cutoff: date | None
) -> tuple[DataFrame, DataFrame]:
    """Return customer snapshots for training (one period before the cutoff) and scoring (at it)."""
    period_days = model.settings.at_risk_days
    cutoff = cutoff or model.settings.as_of - timedelta(days=period_days)
    in_history = "age >= 0"
    in_last_period = f"age BETWEEN 0 AND {period_days - 1}"
    in_next_period = f"age BETWEEN -{period_days} AND -1"
    snapshots = materialize(
        model.sales.groupBy("customer_key", "transaction_date")
        .agg(F.sum("net_sales").alias("spent"))
        .selectExpr("*", f"explode(array(0, {period_days})) AS days_back")
        .selectExpr(
            "*", f"datediff(DATE '{cutoff}', transaction_date) - days_back AS age"
        )
        .groupBy("customer_key", "days_back")
        .agg(
            F.expr(f"min(age) FILTER (WHERE {in_history}) AS days_since_purchase"),
            F.expr(f"max(age) FILTER (WHERE {in_history}) AS days_since_first"),
            F.expr(f"count_if({in_history}) AS purchase_days"),
            F.expr(f"count_if({in_last_period}) AS recent_days"),
            F.expr(f"count_if({in_next_period}) AS later_days"),
            round_to_cents(f"sum(if({in_history}, spent, 0))").alias("revenue"),
            round_to_cents(f"sum(if({in_last_period}, spent, 0))").alias(
                "prior_revenue"
            ),
            round_to_cents(f"sum(if({in_next_period}, spent, 0))").alias(
                "actual_revenue"
            ),
        )
        .filter("purchase_days > 0")
        .join(
            get_current_versions(model.dim_customer, "customer_key", "customer_id"),
            "customer_key",
        )
    )
    return snapshots.filter("days_back > 0"), snapshots.filter("days_back = 0")
