"""Test marts and reports on six synthetic sales against hand-calculated results.

March has no sales. Customers 1 and 2 tie on revenue, and customer 3 has a null order ID, null
profit and zero revenue.
"""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from martspark import Settings
from martspark.plans import marts
from martspark.reports import customers, revenue
from tests.support import assert_rows_equal

SETTINGS = Settings(
    date(2026, 5, 2),
    calendar_start=date(2026, 1, 1),
    daily_budget=Decimal(10),
    medium_value_above=Decimal(0),
    high_value_above=Decimal(300),
    at_risk_days=81,
)
JAN = date(2026, 1, 10)
FEB = date(2026, 2, 10)
APR = date(2026, 4, 10)

FACT_SQL = """
    SELECT *, int(date_format(transaction_date, 'yyyyMMdd')) AS date_key,
           net_sales AS gross_amount_usd, 'Completed' AS transaction_status
    FROM VALUES (DATE '2026-01-10', 1L, 1L, 1L, 1L, 100.00, 40.00, 1.00),
                (DATE '2026-01-10', 2L, 1L, 1L, 2L, 100.00, 40.00, 1.00),
                (DATE '2026-02-10', 1L, 1L, 1L, 3L, 149.50, 10.00, 2.00),
                (DATE '2026-02-10', 3L, 2L, 2L, NULL, 0.00, NULL, 0.00),
                (DATE '2026-04-10', 1L, 1L, 2L, 4L, 50.50, 5.00, 1.00),
                (DATE '2026-04-10', 2L, 1L, 2L, 4L, 200.00, NULL, NULL)
    AS t(transaction_date, customer_key, product_key, region_key, order_id, net_sales,
        profit_amount, quantity)"""
CUSTOMERS_SQL = """
    SELECT *, 'C' || customer_key AS customer_id, 'Shop' AS customer_name,
           'Retail' AS customer_type, 'Narnia' AS country, effective_end_date IS NULL AS is_current
    FROM VALUES (1L, 'Small', 'R1', 'ACTIVE', DATE '2025-01-01', DATE '2026-02-10'),
                (1L, 'Large', 'R2', 'ACTIVE', DATE '2026-02-10', NULL),
                (2L, 'Large', 'R1', 'INACTIVE', DATE '2025-01-01', NULL),
                (3L, NULL, 'R2', 'ACTIVE', DATE '2025-01-01', NULL),
                (4L, 'Small', 'R2', 'ACTIVE', DATE '2025-01-01', NULL)
    AS t(customer_key, customer_segment, region, customer_status, effective_start_date,
        effective_end_date)"""
PRODUCTS_SQL = """
    SELECT *, 'P' || product_key AS product_id, 'Kite' AS product_name, 'Any' AS product_subcategory
    FROM VALUES (1L, 'Former', false), (1L, 'Toys', true), (2L, NULL, true)
    AS t(product_key, product_category, is_current)"""
REGIONS_SQL = "FROM VALUES (1L, 'R1', 'Moor'), (2L, 'R2', 'Dale') t(region_key, region_id, region_name)"

EXPECTED_ROWS = {
    revenue.revenue_kpi_cards: [("2026-04", 251, None, 1, 2, 250.5, 5)],
    revenue.revenue_trend: [
        ("2026-01", 200, 80, 2),
        ("2026-02", 150, 10, 1),
        ("2026-04", 251, 5, 1),
    ],
    revenue.revenue_by_year_month: [
        (2026, 1, 200, 80, 2, 2),
        (2026, 2, 149.5, 10, 1, 2),
        (2026, 4, 250.5, 5, 1, 2),
    ],
    revenue.revenue_by_region: [("Moor", 350, 58.25), ("Dale", 251, 41.75)],
    revenue.revenue_by_category: [("Toys", 600, 5), (None, 0, 0)],
    revenue.revenue_by_segment: [("Large", 600, 2), (None, 0, 1)],
    revenue.top_customers: [
        (1, "C1", "Shop", 300, 3),
        (2, "C2", "Shop", 300, 2),
        (3, "C3", "Shop", 0, 0),
    ],
    revenue.top_products: [(1, "P1", "Kite", 600, 5), (2, "P2", "Kite", 0, 0)],
    revenue.actual_vs_budget: [
        ("2026-01", 310, 200, -110, -35.48),
        ("2026-02", 280, 150, -131, -46.61),
        ("2026-03", 310, 0, -310, -100.0),
        ("2026-04", 300, 251, -50, -16.5),
        ("2026-05", 20, 0, -20, -100.0),
    ],
    customers.customer_kpis: [("2026-04", 2, 1, 0, 2, 125.25)],
    customers.acquisition_trend: [
        ("2026-01", 2, 2),
        ("2026-02", 1, 2),
        ("2026-04", 0, 2),
    ],
    customers.new_vs_existing_revenue: [
        ("2026-01", "New", 200),
        ("2026-02", "New", 0),
        ("2026-02", "Existing", 150),
        ("2026-04", "Existing", 251),
    ],
    customers.customer_retention: [
        ("2026-01", 2, 0, 0, None, 0.0),
        ("2026-02", 1, 2, 1, 50.0, 100.0),
        ("2026-04", 2, 0, 0, None, 0.0),
    ],
    customers.purchase_frequency: [("2-3", 3, 0)],
    customers.value_segment_mix: [
        ("Medium Value", 2, 600, 100.0),
        ("Low Value", 1, 0, 0.0),
    ],
    customers.pareto_top20_share: [(3, 0, None, 600, None)],
    customers.at_risk_customers: [(1, 0)],
    customers.revenue_before_after_move: [
        ("C1", "Shop", FEB, "2026-01", "Moor", "BEFORE move", 100),
        ("C1", "Shop", FEB, "2026-02", "Moor", "AFTER move", 149.5),
        ("C1", "Shop", FEB, "2026-04", "Dale", "AFTER move", 50.5),
    ],
}


@pytest.fixture
def model_of(spark):
    def build_model(condition="true", **overrides):
        fact_df = spark.sql(FACT_SQL).filter(condition)
        settings = replace(SETTINGS, **overrides)
        return SimpleNamespace(
            spark=spark,
            settings=settings,
            fact=fact_df,
            sales=fact_df,
            dim_customer=spark.sql(CUSTOMERS_SQL),
            dim_product=spark.sql(PRODUCTS_SQL),
            dim_region=spark.sql(REGIONS_SQL),
            customer_months=marts.customer_months(
                fact_df, "transaction_date", "net_sales"
            ),
            customer_totals=marts.lifetime_revenue(fact_df, settings),
        )

    return build_model


@pytest.mark.parametrize("report", EXPECTED_ROWS)
def test_report_returns_expected_rows(model_of, report):
    assert_rows_equal(report(model_of()), *EXPECTED_ROWS[report])


def test_no_kpis_or_at_risk_customers_without_a_complete_month(model_of):
    model = model_of("month(transaction_date) = 1", as_of=date(2026, 1, 31))
    assert_rows_equal(revenue.revenue_kpi_cards(model))
    assert_rows_equal(customers.customer_kpis(model), (None, 0, 0, 0, 0, None))
    assert_rows_equal(customers.at_risk_customers(model), (0, None))


def test_month_over_month_growth_uses_unrounded_revenue(model_of):
    cards_df = revenue.revenue_kpi_cards(model_of(as_of=date(2026, 4, 30)))
    assert_rows_equal(cards_df, ("2026-02", 150, -25.25, 1, 2, 149.5, 10))


def test_revenue_shares_are_null_when_total_is_zero(model_of):
    model = model_of("customer_key = 3")
    assert_rows_equal(revenue.revenue_by_region(model), ("Dale", 0, None))
    assert_rows_equal(
        revenue.revenue_kpi_cards(model), ("2026-02", 0, None, 0, 1, None, None)
    )
    assert_rows_equal(customers.value_segment_mix(model), ("Low Value", 1, 0, None))
    products_df = marts.build_product_performance(model.fact, model)
    assert_rows_equal(products_df.select("revenue_contribution_pct"), (None,))


def test_daily_and_monthly_marts(model_of):
    model = model_of()
    assert_rows_equal(
        marts.build_revenue_daily(model.fact, model).select(
            *marts.DAILY_GRAIN[:3], *marts.MEASURES
        ),
        (JAN, "R1", "Toys", 200, 80, 2, 2, 2),
        (FEB, "R1", "Toys", 149.5, 10, 2, 1, 1),
        (FEB, "R2", None, 0, None, 0, 0, 1),
        (APR, "R2", "Toys", 250.5, 5, 1, 1, 2),
    )
    monthly_df = marts.build_customer_monthly(model.fact, model).filter(
        "customer_key != 2"
    )
    assert_rows_equal(
        monthly_df.select(
            "customer_segment", "year_month", "first_purchase_date", "is_new_customer"
        ),
        ("Large", "2026-01", JAN, True),
        ("Large", "2026-02", JAN, False),
        ("Large", "2026-04", JAN, False),
        (None, "2026-02", FEB, True),
    )


def test_lifetime_and_budget_marts(spark, model_of):
    model = model_of()
    assert_rows_equal(
        marts.build_customer_segmentation(model.sales, model).drop(
            "customer_key", "customer_name"
        ),
        ("C1", 300, "Medium Value"),
        ("C2", 300, "Medium Value"),
        ("C3", 0, "Low Value"),
    )
    assert_rows_equal(
        marts.build_product_performance(model.fact, model).drop(
            "product_key", "product_subcategory"
        ),
        ("P1", "Toys", 600, 95, 5, 120, 4, 5, 100.0),
        ("P2", None, 0, None, 0, None, 0, 1, 0.0),
    )
    budget_df = marts.build_budget_monthly(spark, SETTINGS).filter(
        "year_month > '2026-03'"
    )
    assert_rows_equal(budget_df, ("2026-04", 30, 300), ("2026-05", 2, 20))
