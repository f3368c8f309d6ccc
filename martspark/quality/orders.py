"""Referential integrity and line reconciliation checks for order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.functions.money import round_to_cents
from martspark.operators.joins import flag_unknown_keys
from martspark.plans.masters import get_known_rates
from martspark.plans.model import SalesModel


def order_integrity_check(model: SalesModel) -> DataFrame:
    """Return orders with an unknown customer, region, sales representative or exchange rate."""
    checks = {
        "unknown_customer": (model.cleaner.customers, "customer_id"),
        "unknown_region": (model.dim_region, "region_id"),
        "unknown_sales_rep": (model.dim_sales_rep, "sales_rep_id"),
        "no_rate": (get_known_rates(model.rates), "currency"),
    }
    orders = model.orders
    for flag_col, (lookup, join_key) in checks.items():
        orders = flag_unknown_keys(orders, lookup, join_key, flag_col)
    invalid_orders = orders.filter(" OR ".join(checks))
    return invalid_orders.selectExpr(
        "order_id", "customer_id", "currency", "total_amount_usd", *checks
    )


def order_line_reconciliation(model: SalesModel) -> DataFrame:
    """Reconcile each order's header total with the sum of its clean lines, in order currency."""
    headers = model.orders.selectExpr(
        "order_id", "order_status", "total_amount AS header_total"
    )
    line_totals = (
        model.lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"), F.sum("net_amount").alias("amount"))
    )
    comparison = headers.join(line_totals, "order_id", "full").select(
        *headers.columns,
        F.expr("coalesce(lines, 0) AS line_count"),
        round_to_cents("coalesce(amount, 0)").alias("lines_total"),
        round_to_cents("header_total - coalesce(amount, 0)").alias("difference"),
    )
    return comparison.selectExpr(
        "*",
        f"""CASE WHEN header_total IS NULL THEN 'NO_HEADER'
                 WHEN abs(difference) <= {model.settings.tolerance}BD THEN 'RECONCILED'
                 WHEN line_count = 0 THEN 'NO_LINES'
                 ELSE 'MISMATCH' END AS status""",
    )
