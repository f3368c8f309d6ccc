"""Tests for approximate aggregations and predictive models."""

import random
from datetime import date, timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from martspark.models.bands import value_band_refit
from martspark.models.customers import churn_prediction, customer_value_prediction
from martspark.models.forecast import revenue_forecast
from martspark.models.glm import fit_poisson_regression, fit_logistic_regression
from martspark.plans.marts import lifetime_revenue
from martspark.plans.views import ExportModel
from martspark.queries import DEFAULTS, sql
from martspark.reports import estimates
from martspark.runtime import materialize
from martspark.sources.datasets import CUSTOMER, TRANSACTION
from tests import shop
from tests.support import assert_rows_equal, collect_multiset, connect_duckdb

CUTOFF = DEFAULTS.as_of - timedelta(days=180)


def generate_sales_history():
    """Generate customers and sales with a random purchase rate and lifetime per customer.

    One customer is active for the whole period and buys every weekday.
    """
    rng = random.Random(3)
    customers = []
    order_lines = []
    for customer_number in range(100, 900):
        customer_id = f"C{customer_number}"
        segment = rng.choice(["Small", "Large", None])
        customers.append(shop.make_customer(customer_id, customer_segment=segment))
        start = rng.randint(0, 500)
        lifetime_days = rng.randint(1, 700)
        purchase_rate = rng.uniform(0.005, 0.08)
        if customer_number == 100:
            start, lifetime_days, purchase_rate = 0, 560, 1
        for day_offset in range(start, min(start + lifetime_days, 560)):
            day = date(2025, 2, 1) + timedelta(days=day_offset)
            if day_offset == start or rng.random() < purchase_rate / (
                3 if day.weekday() > 4 else 1
            ):
                sale = {
                    "customer_id": customer_id,
                    "transaction_date": str(day),
                    "order_id": rng.choice([None, day_offset, len(order_lines)]),
                    "region_id": f"R{901 + customer_number % 2}",
                    "net_amount": str(customer_number % 7 * rng.randint(0, 4000)),
                }
                order_lines.append(
                    shop.make_order_line(f"sale {len(order_lines)}", **sale)
                )
    return {CUSTOMER: customers, TRANSACTION: order_lines}


@pytest.fixture(scope="module", params=["built", "sf0.01", "sf0.1"])
def folder(data_folder, tmp_path_factory, request):
    if request.param == "built":
        return shop.write_exports(
            tmp_path_factory.mktemp("exports"), generate_sales_history()
        )
    return str(data_folder / request.param)


@pytest.fixture(scope="module")
def model_where(spark, folder):
    """Return a factory that builds the sample model with sales filtered by a SQL condition."""
    full_model = ExportModel(spark, folder, DEFAULTS)
    sales_df = materialize(full_model.fact)
    customers_df = materialize(full_model.dim_customer)
    return lambda condition="true": SimpleNamespace(
        settings=DEFAULTS,
        sales=sales_df.where(condition),
        customer_totals=lifetime_revenue(sales_df.where(condition), DEFAULTS),
        dim_customer=customers_df,
        dim_region=full_model.dim_region,
    )


@pytest.fixture(scope="module")
def sales(folder):
    """Return the sample sales as a pandas DataFrame, computed independently with DuckDB."""
    return (
        connect_duckdb(folder)
        .sql(sql.statement("labelled_sales"))
        .to_arrow_table()
        .to_pandas()
    )


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def compute_roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def sum_revenue_between(sales, start_date, end_date, customer_ids):
    period_sales = sales[sales.transaction_date.between(start_date, end_date)]
    return (
        period_sales.groupby("customer_id")
        .net_sales.sum()
        .reindex(customer_ids, fill_value=0)
        .tolist()
    )


def test_value_band_refit_matches_reference_k_means(model_where):
    result = value_band_refit(model_where()).toPandas()
    log_revenue = np.log1p(result.lifetime_revenue.astype(float))
    bands = result.initial_band
    for _ in range(30):
        centroids = log_revenue.groupby(bands).mean().sort_values()
        distances = np.abs(log_revenue.to_numpy()[:, None] - centroids.to_numpy())
        bands = pd.Series(centroids.index[distances.argmin(axis=1)])
    assert result.fitted_band.tolist() == bands.tolist()
    assert np.allclose(result.band_centre, log_revenue.groupby(bands).transform("mean"))


@pytest.mark.parametrize(
    ("predict", "cutoff", "columns"),
    [
        (churn_prediction, CUTOFF, ("customer_id", "churn_probability")),
        (customer_value_prediction, CUTOFF, ("customer_id", "predicted_revenue")),
        (
            revenue_forecast,
            date(2026, 6, 30),
            ("region_id", "calendar_date", "forecast_usd"),
        ),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    model_where, predict, cutoff, columns
):
    baseline_df = predict(model_where(f"transaction_date <= DATE '{cutoff}'"))
    assert collect_multiset(baseline_df, *columns) == collect_multiset(
        predict(model_where()), *columns
    )


def test_estimates_are_empty_without_sales(model_where):
    for estimate in (
        estimates.approx_distinct_rollup,
        estimates.approx_active_customers,
        estimates.approx_revenue_percentiles,
        value_band_refit,
        churn_prediction,
        customer_value_prediction,
        revenue_forecast,
    ):
        assert_rows_equal(estimate(model_where("net_sales < 0")))


def test_regressions_fit_on_twenty_labelled_rows(spark):
    df = spark.range(20).selectExpr(
        "double(id) AS x", "id % 7 != 0 AND id > 8 AS hit", "id AS n"
    )
    predictions = fit_logistic_regression(df, ["x"], "hit"), fit_poisson_regression(
        df, ["x"], "n", fallback="hit"
    )
    low, high = df.where("x IN (0, 19)").orderBy("x").select(*predictions).collect()
    assert low[0] < 0.2 and high[0] > 0.8 and high[1] > 3 * low[1]
