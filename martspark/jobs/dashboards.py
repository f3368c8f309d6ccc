"""Revenue and customer dashboards, materialized as one table per panel with its display order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martspark.jobs.warehouse import StoredModel, Warehouse
from martspark.plans.model import SalesModel
from martspark.reports import customers, revenue
from martspark.runtime import run_concurrently
from martspark.settings import Settings
from martspark.sources.tables import Table


@dataclass(frozen=True)
class Panel:
    """A report displayed on a dashboard.

    Attributes:
        value: Name of the primary metric column.
        label: SQL expression for the row label.
        ascending_by: SQL expression to sort by ascending. If unset, sorts by ``value`` descending.
    """

    report: Callable[[SalesModel], DataFrame]
    value: str
    label: str = "string(NULL)"
    ascending_by: str | None = None

    @property
    def name(self) -> str:
        """The name of the report function."""
        return self.report.__name__

    def order(self) -> list[Column]:
        """Return the panel's sort keys, with the label as a tiebreaker."""
        sort_key = F.expr(self.ascending_by or f"-{self.value}")
        return [sort_key.asc_nulls_last(), F.expr(self.label).asc_nulls_last()]

    def build(self, model: SalesModel) -> DataFrame:
        """Build the report with a ``position`` column. Panels are small, so a global window is OK."""
        position = F.row_number().over(Window.orderBy(*self.order()))
        return self.report(model).withColumn("position", position)


def _build_monthly_panel(
    report: Callable[[SalesModel], DataFrame], value: str, label: str
) -> Panel:
    return Panel(report, value, label, ascending_by=label)


DASHBOARDS = {
    "revenue": (
        Panel(revenue.revenue_kpi_cards, "total_revenue"),
        _build_monthly_panel(revenue.revenue_trend, "revenue", "month"),
        Panel(revenue.revenue_by_region, "revenue", "region_name"),
        Panel(revenue.revenue_by_category, "revenue", "product_category"),
        Panel(revenue.revenue_by_segment, "revenue", "customer_segment"),
        Panel(revenue.top_customers, "revenue", "customer_id"),
        Panel(revenue.top_products, "revenue", "product_id"),
        _build_monthly_panel(revenue.actual_vs_budget, "actual", "year_month"),
    ),
    "customer": (
        Panel(customers.customer_kpis, "total_customers"),
        _build_monthly_panel(
            customers.acquisition_trend, "new_customers", "year_month"
        ),
        _build_monthly_panel(
            customers.new_vs_existing_revenue, "revenue", "year_month || '|' || cohort"
        ),
        _build_monthly_panel(
            customers.customer_retention, "retention_pct", "year_month"
        ),
        Panel(
            customers.purchase_frequency, "customers", "frequency_band", "min_orders"
        ),
        Panel(
            customers.value_segment_mix, "lifetime_revenue", "customer_segment_value"
        ),
        Panel(customers.pareto_top20_share, "top20_revenue_share_pct"),
        Panel(customers.at_risk_customers, "revenue_at_risk"),
    ),
}


def publish_dashboard(warehouse: Warehouse, settings: Settings, dashboard: str) -> None:
    """Overwrite every panel under ``dashboards/<dashboard>``, reading only the gold tables."""
    model = StoredModel(warehouse, settings)

    def write_panel(panel: Panel) -> None:
        _get_panel_table(warehouse, dashboard, panel).replace(panel.build(model))

    run_concurrently(
        warehouse.spark,
        *(partial(write_panel, panel) for panel in DASHBOARDS[dashboard]),
    )


def read_panel(warehouse: Warehouse, dashboard: str, panel: Panel) -> DataFrame:
    """Read all columns of a published panel, sorted in display order."""
    return _get_panel_table(warehouse, dashboard, panel).read().orderBy("position")


def _get_panel_table(warehouse: Warehouse, dashboard: str, panel: Panel) -> Table:
    return Table(
        warehouse.spark, f"{warehouse.path}/dashboards/{dashboard}/{panel.name}"
    )
