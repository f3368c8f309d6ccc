"""Revenue reports for the executive dashboard."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from martspark.functions.dates import fiscal_calendar_columns, month_start, year_month
from martspark.functions.money import (
    round_to_cents,
    round_to_dollars,
    percent,
    safe_divide,
)
from martspark.operators.joins import flag_unknown_keys, lookup_join
from martspark.operators.ranking import top_rows
from martspark.plans.dimensions import get_current_versions, build_dim_date
from martspark.plans.marts import build_budget_monthly
from martspark.plans.masters import get_known_rates
from martspark.plans.model import SalesModel


def revenue_kpi_cards(model: SalesModel) -> DataFrame:
    """Return KPIs and month-over-month growth for the latest complete month with sales."""
    current_month = model.settings.running_month
    complete_months_df = model.sales.filter(
        f"transaction_date < DATE '{current_month}'"
    )
    report_month = (
        complete_months_df.agg(F.max("transaction_date")).first()[0] or current_month
    ).replace(day=1)
    prior_month = (report_month - timedelta(days=1)).replace(day=1)
    date_filter = (
        f"date_key >= {prior_month:%Y%m%d} AND date_key < {current_month:%Y%m%d}"
    )
    monthly_df = _group_by_month(model.fact.filter(date_filter)).agg(
        F.sum("net_sales").alias("revenue"),
        round_to_dollars("sum(profit_amount)").alias("profit"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
    )
    with_prior_df = monthly_df.selectExpr(
        "*", "lag(revenue) OVER (ORDER BY month) AS before"
    )
    latest_df = with_prior_df.filter(f"month = DATE '{report_month}'")
    return latest_df.select(
        year_month("month").alias("year_month"),
        round_to_dollars("revenue").alias("total_revenue"),
        percent("revenue - before", "before").alias("revenue_growth_pct"),
        "total_orders",
        "total_customers",
        safe_divide("revenue", "total_orders").alias("avg_order_value"),
        "profit",
    )


def revenue_trend(model: SalesModel) -> DataFrame:
    """Return monthly revenue and profit, rounded to whole dollars, and the order count."""
    monthly_df = _group_by_month(model.fact).agg(
        round_to_dollars("sum(net_sales)").alias("revenue"),
        round_to_dollars("sum(profit_amount)").alias("profit"),
        F.count_distinct("order_id").alias("orders"),
    )
    return monthly_df.withColumn("month", year_month("month"))


def revenue_by_year_month(model: SalesModel) -> DataFrame:
    """Return monthly revenue and profit, rounded to cents, and distinct order and customer counts."""
    date_col = "transaction_date"
    return model.fact.groupBy(
        F.year(date_col).alias("year"), F.month(date_col).alias("month")
    ).agg(
        round_to_cents("sum(net_sales)").alias("revenue_usd"),
        round_to_cents("sum(profit_amount)").alias("profit_usd"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
    )


def revenue_by_region(model: SalesModel) -> DataFrame:
    """Return revenue and share of total revenue by sales region name."""
    totals_df = model.sales.groupBy("region_key").agg(
        F.sum("net_sales").alias("amount")
    )
    region_totals_df = (
        totals_df.join(model.dim_region, "region_key")
        .groupBy("region_name")
        .agg(F.sum("amount").alias("amount"))
        .selectExpr("*", "sum(amount) OVER () AS total")
    )
    return region_totals_df.select(
        "region_name",
        round_to_dollars("amount").alias("revenue"),
        percent("amount", "total").alias("share_pct"),
    )


def revenue_by_category(model: SalesModel) -> DataFrame:
    """Return revenue and units by current product category."""
    return (
        _aggregate_product_totals(model, "product_category")
        .groupBy("product_category")
        .agg(
            round_to_dollars("sum(revenue)").alias("revenue"),
            round_to_cents("sum(units)").alias("units"),
        )
    )


def revenue_by_segment(model: SalesModel) -> DataFrame:
    """Return revenue and the number of customers with sales by current customer segment."""
    totals_df = model.sales.groupBy("customer_key").agg(
        F.sum("net_sales").alias("amount")
    )
    return (
        totals_df.join(
            get_current_versions(
                model.dim_customer, "customer_key", "customer_segment"
            ),
            "customer_key",
        )
        .groupBy("customer_segment")
        .agg(
            round_to_dollars("sum(amount)").alias("revenue"),
            F.count("*").alias("customers"),
        )
    )


def top_customers(model: SalesModel, count: int = 10) -> DataFrame:
    """Return the top customers by lifetime revenue. Duplicate names stay separate; IDs break ties."""
    totals_df = model.sales.groupBy("customer_key").agg(
        round_to_cents("sum(net_sales)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    customers_df = get_current_versions(
        model.dim_customer, "customer_key", "customer_id", "customer_name"
    )
    customer_totals_df = customers_df.join(totals_df, "customer_key").drop(
        "customer_key"
    )
    return top_rows(customer_totals_df, count, F.desc("revenue"), F.asc("customer_id"))


def top_products(model: SalesModel, count: int = 10) -> DataFrame:
    """Return the top products by lifetime revenue. Duplicate names stay separate; IDs break ties."""
    product_totals_df = _aggregate_product_totals(model, "product_id", "product_name")
    return top_rows(product_totals_df, count, F.desc("revenue"), F.asc("product_id"))


def actual_vs_budget(model: SalesModel) -> DataFrame:
    """Compare revenue to budget for every calendar month to date, including months without sales."""
    actuals_df = (
        _group_by_month(model.sales)
        .agg(F.sum("net_sales").alias("amount"))
        .select(year_month("month").alias("year_month"), "amount")
    )
    variance_expr = "coalesce(amount, 0) - budget_usd"
    return (
        build_budget_monthly(model.spark, model.settings)
        .join(actuals_df, "year_month", "left")
        .select(
            "year_month",
            "budget_usd",
            round_to_dollars("coalesce(amount, 0)").alias("actual"),
            round_to_dollars(variance_expr).alias("variance"),
            percent(variance_expr, "budget_usd").alias("variance_pct"),
        )
    )


def daily_sales_calendar(model: SalesModel) -> DataFrame:
    """Return sales and month-to-date revenue and budget for every calendar day through ``as_of``."""
    settings = model.settings
    daily_sales_df = model.sales.groupBy(
        F.col("transaction_date").alias("calendar_date")
    ).agg(F.count("*").alias("lines"), F.sum("net_sales").alias("amount"))
    calendar_df = build_dim_date(model.spark, settings).filter(
        f"calendar_date <= DATE '{settings.as_of}'"
    )
    mtd_window = "OVER (PARTITION BY year_month ORDER BY calendar_date)"
    return calendar_df.join(daily_sales_df, "calendar_date", "left").select(
        *calendar_df.columns,
        F.expr("coalesce(lines, 0) AS line_items"),
        round_to_cents("coalesce(amount, 0)").alias("revenue_usd"),
        round_to_cents(f"sum(coalesce(amount, 0)) {mtd_window}").alias(
            "month_to_date_usd"
        ),
        round_to_cents(f"{settings.daily_budget}BD * count(*) {mtd_window}").alias(
            "budget_to_date_usd"
        ),
    )


def margin_waterfall(model: SalesModel) -> DataFrame:
    """Return the breakdown from gross sales to profit by month and current product category.

    The margin denominator only includes revenue from lines with a known cost, so
    ``uncosted_lines`` do not understate the margin.
    """
    measures = {
        "gross_usd": "gross_amount_usd",
        "discount_usd": "discount_usd",
        "tax_usd": "tax_usd",
        "net_usd": "net_sales",
        "cost_usd": "cost_amount",
        "profit_usd": "profit_amount",
    }
    ratio_inputs = {
        "costed": "if(profit_amount IS NULL, NULL, net_sales)",
        "returned": "if(transaction_status = 'Returned', net_sales, 0)",
    }
    product_totals_df = _group_by_month(model.fact, "product_key").agg(
        *(
            F.expr(f"sum({expr}) AS {name}")
            for name, expr in (measures | ratio_inputs).items()
        ),
        F.expr("count_if(profit_amount IS NULL) AS uncosted"),
    )
    return (
        product_totals_df.join(
            get_current_versions(model.dim_product, "product_key", "product_category"),
            "product_key",
        )
        .groupBy(year_month("month").alias("year_month"), "product_category")
        .agg(
            *(round_to_cents(f"sum({name})").alias(name) for name in measures),
            F.sum("uncosted").alias("uncosted_lines"),
            percent("sum(discount_usd)", "sum(gross_usd)").alias("discount_pct"),
            percent("sum(profit_usd)", "sum(costed)").alias("margin_pct"),
            percent("sum(returned)", "sum(net_usd)").alias("returned_pct"),
        )
    )


def fiscal_revenue_net_of_returns(model: SalesModel) -> DataFrame:
    """Return completed sales net of returns by fiscal quarter and territory, with YTD totals."""
    fiscal_cols = fiscal_calendar_columns("month", model.settings.fiscal_start_month)
    totals_df = _group_by_month(model.sales, "region_key", "transaction_status").agg(
        F.sum("net_sales").alias("amount")
    )
    ytd_window = "OVER (PARTITION BY fiscal_year, territory ORDER BY fiscal_quarter)"
    return (
        lookup_join(totals_df.withColumns(fiscal_cols), model.dim_region, "region_key")
        .groupBy("fiscal_year", "fiscal_quarter", "territory")
        .agg(
            round_to_cents(
                "sum(if(transaction_status = 'Completed', amount, 0))"
            ).alias("completed_usd"),
            round_to_cents("sum(if(transaction_status = 'Returned', amount, 0))").alias(
                "returned_usd"
            ),
        )
        .withColumn("net_usd", round_to_cents("completed_usd - returned_usd"))
        .withColumn("year_to_date_usd", round_to_cents(f"sum(net_usd) {ytd_window}"))
    )


def sales_rep_performance(model: SalesModel) -> DataFrame:
    """Return each sales rep's totals across all regions, ranked by revenue within their home region."""
    totals_df = model.fact.groupBy("sales_rep_key").agg(
        F.sum("net_sales").alias("revenue"),
        F.sum("profit_amount").alias("profit"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
    )
    reps_df = model.dim_sales_rep.join(totals_df, "sales_rep_key", "left").select(
        "sales_rep_id",
        "sales_rep_name",
        "region_id",
        round_to_cents("coalesce(revenue, 0)").alias("revenue_usd"),
        round_to_cents("coalesce(profit, 0)").alias("profit_usd"),
        F.expr("coalesce(orders, 0) AS orders"),
        F.expr("coalesce(customers, 0) AS customers"),
    )
    rank_expr = "rank() OVER (PARTITION BY region_id ORDER BY revenue_usd DESC)"
    return reps_df.selectExpr("*", f"{rank_expr} AS region_rank")


def currency_exposure(model: SalesModel) -> DataFrame:
    """Aggregate clean lines by month and currency, flagging missing exchange rates (defaulted to 1)."""
    totals_df = _group_by_month(model.lines, "currency").agg(
        F.count("*").alias("line_items"),
        round_to_cents("sum(net_amount)").alias("net_local"),
        round_to_cents("sum(net_sales_usd)").alias("net_usd"),
    )
    flagged_df = flag_unknown_keys(
        totals_df, get_known_rates(model.rates), "currency", "rate_missing"
    )
    return flagged_df.selectExpr(
        "*", "sum(net_usd) OVER (PARTITION BY month) AS total"
    ).select(
        year_month("month").alias("year_month"),
        "currency",
        "line_items",
        "net_local",
        "net_usd",
        "rate_missing",
        percent("net_usd", "total").alias("share_pct"),
    )


def _group_by_month(lines_df: DataFrame, *group_cols: str) -> GroupedData:
    return lines_df.groupBy(month_start("transaction_date").alias("month"), *group_cols)


def _aggregate_product_totals(model: SalesModel, *attribute_cols: str) -> DataFrame:
    totals_df = model.fact.groupBy("product_key").agg(
        round_to_cents("sum(net_sales)").alias("revenue"),
        round_to_cents("sum(quantity)").alias("units"),
    )
    products_df = get_current_versions(
        model.dim_product, "product_key", *attribute_cols
    )
    return products_df.join(totals_df, "product_key").drop("product_key")
