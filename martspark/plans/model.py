"""Read interfaces for marts, reports and checks.

Consumers depend only on these two protocols, so the same code runs on stored warehouse tables
(``jobs.warehouse.StoredModel``) and on raw exports (``plans.views.ExportModel``).
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from martspark.plans.transactions import LineCleaner
from martspark.settings import Settings


class Dimensions(Protocol):
    """The gold dimensions and the settings that define the date dimension."""

    settings: Settings
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_region: DataFrame
    dim_sales_rep: DataFrame


class SalesModel(Dimensions, Protocol):
    """All layers of the sales model.

    ``lines_with_customer`` is the cleaned ``lines`` plus the ``fact.with_customer`` columns.

    ``sales`` has the same rows as ``fact``, but guarantees only ``order_id``, ``transaction_date``,
    ``transaction_status``, ``net_sales`` and the customer, region and sales rep keys. Prefer it
    when those columns are enough: on raw exports it avoids the product cost join.

    ``customer_months`` holds ``revenue`` by ``customer_key`` and ``month``. ``customer_totals``
    holds ``lifetime_revenue`` and its value band. A warehouse serves both from marts.
    """

    spark: SparkSession
    cleaner: LineCleaner
    bronze_lines: DataFrame
    rates: DataFrame
    orders: DataFrame
    lines: DataFrame
    lines_with_customer: DataFrame
    quarantine: DataFrame
    sales: DataFrame
    fact: DataFrame
    customer_months: DataFrame
    customer_totals: DataFrame
