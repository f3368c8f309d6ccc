"""Registry of the reports and checks that can be run by name on a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from martspark.jobs import audit as trail
from martspark.jobs.warehouse import StoredModel
from martspark.models import bands, forecast
from martspark.models import customers as predictions
from martspark.operators.profile import column_profile
from martspark.plans import bronze
from martspark.quality import audit, health, orders, rejects
from martspark.reports import customers, estimates, revenue
from martspark.sources.datasets import SOURCES


def revenue_reconciliation(model: StoredModel) -> DataFrame:
    """Reconcile bronze revenue with the silver and quarantine tables, recomputing all totals."""
    lines = model.bronze_lines
    duplicate_id_lines = audit.sharing_an_id(lines, audit.repeated_ids(lines))
    metrics = audit.stored_figures(
        model, audit.source_totals(lines, model), duplicate_id_lines
    )
    return audit.reconciliation(metrics)


def latest_runs(model: StoredModel) -> DataFrame:
    """Return the most recent audit trail records."""
    return trail.latest_runs(model.warehouse)


def batch_history(model: StoredModel) -> DataFrame:
    """Summarize the ingestion batches of the bronze order lines."""
    return bronze.summarize_batches(model.bronze_lines)


def bronze_profile(model: StoredModel) -> DataFrame:
    """Return row, null and distinct counts for the business columns of every bronze table."""
    tables = {source.name: model.warehouse[source.table].read() for source in SOURCES}
    return column_profile(
        {name: bronze.drop_metadata_columns(df) for name, df in tables.items()}
    )


REPORTS: dict[str, Callable[[StoredModel], DataFrame]] = {
    report.__name__: report
    for report in (
        revenue.revenue_kpi_cards,
        revenue.revenue_trend,
        revenue.revenue_by_year_month,
        revenue.revenue_by_region,
        revenue.revenue_by_category,
        revenue.revenue_by_segment,
        revenue.top_customers,
        revenue.top_products,
        revenue.actual_vs_budget,
        revenue.daily_sales_calendar,
        revenue.margin_waterfall,
        revenue.fiscal_revenue_net_of_returns,
        revenue.sales_rep_performance,
        revenue.currency_exposure,
        customers.customer_kpis,
        customers.acquisition_trend,
        customers.new_vs_existing_revenue,
        customers.revenue_bridge,
        customers.cohort_retention,
        customers.customer_retention,
        customers.purchase_frequency,
        customers.value_segment_mix,
        customers.pareto_top20_share,
        customers.at_risk_customers,
        customers.at_risk_customer_list,
        customers.revenue_before_after_move,
        customers.asof_customer_attribution,
        estimates.approx_distinct_rollup,
        estimates.approx_active_customers,
        estimates.approx_revenue_percentiles,
        bands.value_band_refit,
        predictions.churn_prediction,
        predictions.customer_value_prediction,
        forecast.revenue_forecast,
        health.source_health,
        health.silver_health,
        health.fact_health,
        health.dimension_health,
        health.fact_unmatched_lines,
        rejects.reject_reasons,
        rejects.rejects_by_rule,
        rejects.rejected_revenue,
        rejects.missing_master_records,
        orders.order_integrity_check,
        orders.order_line_reconciliation,
        revenue_reconciliation,
        latest_runs,
        batch_history,
        bronze_profile,
    )
}
