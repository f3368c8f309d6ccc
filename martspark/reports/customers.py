"""Customer reports: acquisition, retention, revenue concentration, churn risk and region changes.

Reports first aggregate order lines by customer and month (or day), so the row count per customer
is bounded by the number of periods, regardless of order volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.functions.bands import bucketize
from martspark.functions.dates import month_start, year_month
from martspark.functions.money import (
    round_to_cents,
    round_to_dollars,
    percent,
    safe_divide,
)
from martspark.operators.joins import (
    EFFECTIVE_END_COL,
    EFFECTIVE_START_COL,
    as_of_join,
    lookup_join,
)
from martspark.operators.ranking import top_slice
from martspark.operators.sieve import might_contain
from martspark.plans.dimensions import get_current_versions
from martspark.plans.marts import assign_value_band
from martspark.plans.model import SalesModel
from martspark.runtime import materialize


def customer_kpis(model: SalesModel) -> DataFrame:
    """Return a single row of customer KPIs for the latest complete month with sales."""
    # Keeping only each customer's last active month still captures every buyer in the latest month.
    last_active_month_df = (
        model.customer_months.filter(f"month < DATE '{model.settings.running_month}'")
        .groupBy("customer_key")
        .agg(
            F.expr("max(month) AS month"),
            F.expr("max(month) = min(month) AS is_new"),
            F.expr("max_by(revenue, month) AS revenue"),
        )
    )
    statuses_df = get_current_versions(
        model.dim_customer, "customer_key", "customer_status"
    )
    monthly_df = (
        last_active_month_df.join(statuses_df, "customer_key")
        .groupBy("month")
        .agg(
            F.expr("count(*) AS total_customers"),
            F.expr("count_if(customer_status = 'ACTIVE') AS active_customers"),
            F.expr("count_if(is_new) AS new_customers_last_month"),
            F.expr("count_if(NOT is_new AND revenue > 0) AS returning_customers"),
            safe_divide("sum(revenue)", "count_if(revenue > 0)").alias("average"),
        )
    )
    count_cols = monthly_df.drop("month", "average").columns
    return monthly_df.agg(
        year_month("max(month)").alias("year_month"),
        *(
            F.expr(f"coalesce(max_by({name}, month), 0) AS {name}")
            for name in count_cols
        ),
        F.expr("max_by(average, month) AS avg_revenue_per_customer"),
    )


def acquisition_trend(model: SalesModel) -> DataFrame:
    """Count new and total active customers per month."""
    return (
        _add_cohort_month(model)
        .groupBy(year_month("month").alias("year_month"))
        .agg(
            F.expr("count_if(month = cohort) AS new_customers"),
            F.expr("count(*) AS total_active_customers"),
        )
    )


def new_vs_existing_revenue(model: SalesModel) -> DataFrame:
    """Split monthly revenue between new (first-month) and existing customers."""
    cohort_label = F.expr("if(month = cohort, 'New', 'Existing') AS cohort")
    return (
        _add_cohort_month(model)
        .groupBy(year_month("month").alias("year_month"), cohort_label)
        .agg(round_to_dollars("sum(revenue)").alias("revenue"))
    )


def revenue_bridge(model: SalesModel) -> DataFrame:
    """Break down the month-over-month revenue change into customer-level movements.

    Each month's revenue equals the prior month's revenue plus five movements: new, reactivated,
    expansion, contraction and lapsed.
    """
    movement_conditions = {
        "new_usd": "month = cohort",
        "reactivated_usd": "month > cohort AND prior IS NULL",
        "expansion_usd": "revenue > prior",
        "contraction_usd": "revenue < prior",
        "lapsed_usd": "revenue IS NULL",
    }
    stack_months_expr = (
        "stack(2, month, revenue, NULL, add_months(month, 1), NULL, revenue)"
    )
    delta_expr = "coalesce(revenue, 0) - coalesce(prior, 0)"
    return (
        _add_cohort_month(model)
        .selectExpr(
            "customer_key", "cohort", f"{stack_months_expr} AS (month, revenue, prior)"
        )
        .filter(f"month <= DATE '{model.settings.running_month}'")
        .groupBy("customer_key", "cohort", "month")
        .agg(
            round_to_cents("max(revenue)").alias("revenue"),
            round_to_cents("max(prior)").alias("prior"),
        )
        .groupBy(year_month("month").alias("year_month"))
        .agg(
            round_to_cents("coalesce(sum(prior), 0)").alias("prior_revenue_usd"),
            *(
                round_to_cents(f"sum(if({condition}, {delta_expr}, 0))").alias(name)
                for name, condition in movement_conditions.items()
            ),
            round_to_cents("coalesce(sum(revenue), 0)").alias("revenue_usd"),
        )
    )


def cohort_retention(model: SalesModel) -> DataFrame:
    """Return active customers and revenue by acquisition cohort and months since acquisition."""
    cohort_activity_df = (
        _add_cohort_month(model)
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            round_to_cents("sum(revenue)").alias("revenue_usd"),
        )
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort) AS cohort_size"
        )
    )
    return cohort_activity_df.select(
        year_month("cohort").alias("cohort_month"),
        F.expr("int(months_between(month, cohort)) AS months_since"),
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size").alias("active_pct"),
        "revenue_usd",
    )


def customer_retention(model: SalesModel) -> DataFrame:
    """Return customers with revenue in two consecutive months as a share of each month's buyers."""
    prev_month_expr = "lag(month) OVER (PARTITION BY customer_key ORDER BY month)"
    monthly_df = (
        model.customer_months.filter("revenue > 0")
        .selectExpr("month", f"{prev_month_expr} = add_months(month, -1) AS came_back")
        .groupBy("month")
        .agg(F.count("*").alias("buyers"), F.count_if("came_back").alias("retained"))
        .selectExpr("*", "lag(struct(month, buyers)) OVER (ORDER BY month) AS prior")
        .selectExpr(
            "*",
            "if(prior.month = add_months(month, -1), prior.buyers, 0) AS prior_buyers",
        )
    )
    return monthly_df.select(
        year_month("month").alias("year_month"),
        "buyers",
        "prior_buyers",
        "retained",
        percent("retained", "prior_buyers").alias("retention_pct"),
        percent("retained", "buyers").alias("repeat_share_pct"),
    )


def purchase_frequency(model: SalesModel) -> DataFrame:
    """Count customers per order frequency band. The one-off band requires exactly one order."""
    repeat_band = bucketize("orders", {3: "4-10", 10: "10+"}, otherwise="2-3")
    frequency_band = F.when(F.col("orders") == 1, "1 (one-off)").otherwise(repeat_band)
    return (
        model.sales.groupBy("customer_key")
        .agg(F.count_distinct("order_id").alias("orders"))
        .groupBy(frequency_band.alias("frequency_band"))
        .agg(F.count("*").alias("customers"), F.min("orders").alias("min_orders"))
    )


def value_segment_mix(model: SalesModel) -> DataFrame:
    """Return the customer count, lifetime revenue and revenue share of each value band."""
    band_totals_df = (
        model.customer_totals.groupBy("customer_segment_value")
        .agg(F.count("*").alias("customers"), F.sum("lifetime_revenue").alias("amount"))
        .selectExpr("*", "sum(amount) OVER () AS total")
    )
    return band_totals_df.select(
        "customer_segment_value",
        "customers",
        round_to_dollars("amount").alias("lifetime_revenue"),
        percent("amount", "total").alias("share_pct"),
    )


def pareto_top20_share(model: SalesModel) -> DataFrame:
    """Compute the exact revenue share of the top 20% of customers."""
    return top_slice(model.customer_totals, "lifetime_revenue", top_percent=20).select(
        F.col("members").alias("customers"),
        F.col("top_members").alias("top_customers"),
        round_to_cents("top_amount").alias("top_revenue"),
        round_to_cents("total_amount").alias("total_revenue"),
        percent("top_amount", "total_amount").alias("top20_revenue_share_pct"),
    )


def at_risk_customers(model: SalesModel) -> DataFrame:
    """Count customers inactive for at least ``at_risk_days`` and sum their lifetime revenue."""
    return _get_inactive_customers(model).agg(
        F.count("*").alias("at_risk_customers"),
        round_to_dollars("sum(lifetime_revenue)").alias("revenue_at_risk"),
    )


def at_risk_customer_list(model: SalesModel) -> DataFrame:
    """Return one row per at-risk customer, with their value band and assigned sales rep."""
    attribute_cols = ("customer_id", "customer_name", "customer_status", "sales_rep_id")
    customers_df = get_current_versions(
        model.dim_customer, "customer_key", *attribute_cols
    )
    return customers_df.join(_get_inactive_customers(model), "customer_key").select(
        *attribute_cols,
        "last_purchase_date",
        F.expr(
            f"datediff(DATE '{model.settings.as_of}', last_purchase_date) AS days_quiet"
        ),
        "lifetime_revenue",
        assign_value_band("lifetime_revenue", model.settings).alias(
            "customer_segment_value"
        ),
    )


def revenue_before_after_move(model: SalesModel) -> DataFrame:
    """Return monthly revenue by sales region before and after each customer's latest relocation."""
    version_window = (
        f"OVER (PARTITION BY customer_key ORDER BY {EFFECTIVE_START_COL} NULLS FIRST)"
    )
    relocated_df = materialize(
        model.dim_customer.selectExpr(
            "*", f"lag(struct(region)) {version_window} AS earlier"
        )
        .groupBy("customer_key", "customer_id")
        .agg(
            F.expr("max(customer_name) FILTER (WHERE is_current) AS customer_name"),
            F.expr(
                f"max({EFFECTIVE_START_COL}) FILTER (WHERE earlier != struct(region)) AS moved_on"
            ),
        )
        .filter("moved_on IS NOT NULL")
    )
    regions_df = model.dim_region.select("region_key", "region_name")
    sales_df = model.sales.filter(might_contain(relocated_df, "customer_key"))
    daily_df = _aggregate_daily_totals(
        sales_df, "net_sales", "customer_key", "region_key"
    )
    return (
        lookup_join(
            daily_df.join(relocated_df, "customer_key"), regions_df, "region_key"
        )
        .groupBy(
            "customer_id",
            "customer_name",
            "moved_on",
            year_month("transaction_date").alias("year_month"),
            "region_name",
            F.expr(
                "if(transaction_date < moved_on, 'BEFORE move', 'AFTER move') AS period"
            ),
        )
        .agg(round_to_cents("sum(amount)").alias("revenue"))
    )


def asof_customer_attribution(model: SalesModel) -> DataFrame:
    """Aggregate monthly revenue of clean lines by customer region and segment as of the sale date."""
    customer_versions_df = model.dim_customer.selectExpr(
        "customer_id",
        "region AS customer_region",
        "customer_segment",
        EFFECTIVE_START_COL,
        EFFECTIVE_END_COL,
    )
    month_col = month_start("transaction_date").alias("year_month")
    daily_df = _aggregate_daily_totals(model.lines, "net_sales_usd", "customer_id")
    return (
        as_of_join(daily_df, customer_versions_df, "customer_id", "transaction_date")
        .groupBy(month_col, "customer_region", "customer_segment")
        .agg(
            round_to_cents("sum(amount)").alias("revenue_usd"),
            F.sum("lines").alias("line_items"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("year_month", year_month("year_month"))
    )


def _aggregate_daily_totals(
    lines_df: DataFrame, amount_col: str, *group_cols: str
) -> DataFrame:
    grouped = lines_df.groupBy(*group_cols, "transaction_date")
    return grouped.agg(F.sum(amount_col).alias("amount"), F.count("*").alias("lines"))


def _get_inactive_customers(model: SalesModel) -> DataFrame:
    cutoff_date = model.settings.as_of - timedelta(days=model.settings.at_risk_days)
    customers_df = model.sales.groupBy("customer_key").agg(
        F.max("transaction_date").alias("last_purchase_date"),
        round_to_cents("sum(net_sales)").alias("lifetime_revenue"),
    )
    return customers_df.filter(f"last_purchase_date <= DATE '{cutoff_date}'")


def _add_cohort_month(model: SalesModel) -> DataFrame:
    cohort_expr = "min(month) OVER (PARTITION BY customer_key) AS cohort"
    return model.customer_months.selectExpr("*", cohort_expr)
