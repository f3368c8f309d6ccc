"""Table layouts and table access for a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from martspark.functions.text import format_sql_list
from martspark.plans.fact import with_customer
from martspark.plans.marts import customer_months
from martspark.plans.orders import ORDER_BUCKET_COL
from martspark.plans.transactions import LineCleaner
from martspark.runtime import new_scratch_path
from martspark.settings import Settings
from martspark.sources.datasets import SOURCES, UPDATE_FEEDS
from martspark.sources.tables import (
    BATCH_NUMBER_COLUMN,
    FOLDER_COLUMN,
    Layout,
    Marks,
    Table,
    collect_partition_folders,
)

_PLAIN = Layout()
_NUMBERED = Layout(numbered=True)

TABLE_LAYOUTS = {
    "bronze_customers": _NUMBERED,
    "bronze_products": _NUMBERED,
    "bronze_regions": _NUMBERED,
    "bronze_sales_reps": _NUMBERED,
    "bronze_currencies": _NUMBERED,
    "bronze_orders": Layout((), ("order_id",), numbered=True),
    "bronze_transactions": Layout(("dt",), ("transaction_id",), numbered=True),
    "bronze_order_log": Layout((), ("order_id",), numbered=True),
    "bronze_customer_log": Layout((), ("customer_id",), numbered=True),
    "bronze_branch_lines": _PLAIN,
    "bronze_type_evidence": _NUMBERED,
    "bronze_column_types": _PLAIN,
    "silver_customers": _PLAIN,
    "silver_products": _PLAIN,
    "silver_exchange_rates": _PLAIN,
    "silver_rate_corrections": _PLAIN,
    "silver_orders": Layout(("order_month", ORDER_BUCKET_COL), ("order_id",)),
    "silver_transactions": Layout(
        ("transaction_date",), ("transaction_id",), numbered=True
    ),
    "silver_changed_days": _PLAIN,
    "silver_quarantine": Layout(("provisional",)),
    "gold_dim_date": _PLAIN,
    "gold_dim_region": _PLAIN,
    "gold_dim_sales_rep": _PLAIN,
    "gold_dim_customer": _PLAIN,
    "gold_dim_product": _PLAIN,
    "gold_changed_customers": _PLAIN,
    "gold_changed_products": _PLAIN,
    "gold_customer_history": _PLAIN,
    # Date filters prune partitions, and customer filters skip most data within each partition. The
    # unique key is the last sort column so that a skewed customer's rows can be split across files.
    "gold_fact_sales": Layout(("date_key",), ("customer_key", "sales_key")),
    "gold_changed_days": _PLAIN,
    "quality_audit": _PLAIN,
    "quality_rival_lines": _PLAIN,
    "mart_revenue_daily": Layout(("date_key",)),
    "mart_customer_monthly": _PLAIN,
    "mart_customer_segmentation": _PLAIN,
    "mart_product": _PLAIN,
    "mart_budget_monthly": _PLAIN,
    "mart_live_revenue": _PLAIN,
    **{f"staging_{dataset.name}": _PLAIN for dataset in (*SOURCES, *UPDATE_FEEDS)},
    **{f"bronze_typed_{dataset.name}": _PLAIN for dataset in SOURCES},
    **{
        f"bronze_{dataset.name}_deliveries": _PLAIN
        for dataset in SOURCES
        if dataset.undated
    },
}

# Maps each table that is consumed incrementally by date to the log of its changed partitions.
_CHANGED_DAYS_TABLES = {
    "silver_transactions": "silver_changed_days",
    "gold_fact_sales": "gold_changed_days",
}


class Warehouse:
    """The bronze, silver and gold layers under one root path, each created on first write.

    Open with ``read_only`` whenever another process may be loading the warehouse.
    """

    def __init__(self, spark: SparkSession, path: str, read_only: bool = False) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._read_only = read_only
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark))

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            in_gold = name.startswith(("mart_", "quality_"))
            path = f"{self.path}/{f'gold/{name}' if in_gold else name.replace('_', '/', 1)}"
            on_change = (
                partial(self._note_days, name) if name in _CHANGED_DAYS_TABLES else None
            )
            table = Table(
                self.spark, path, TABLE_LAYOUTS[name], on_change, self._read_only
            )
            self._tables.setdefault(name, table)
        return self._tables[name]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query that writes to this warehouse."""
        return f"{self.path}/checkpoints/{stream_name}"

    def versions(self, *names: str) -> dict[str, int]:
        """Return each table's current version, to be stored as a downstream table's marks."""
        return {name: self[name].state.version for name in names}

    def changed_days(self, name: str, since_version: int) -> list[str]:
        """List the silver transaction or fact date partitions changed after ``since_version``."""
        change_log_df = self[_CHANGED_DAYS_TABLES[name]].read()
        return collect_partition_folders(
            change_log_df.filter(f"{BATCH_NUMBER_COLUMN} > {since_version}")
        )

    def create_views(self) -> None:
        """Register the current snapshot of each existing table as a temp view of the same name."""
        for name in TABLE_LAYOUTS:
            if self[name].exists:
                self[name].read().createOrReplaceTempView(name)

    def refresh(
        self, name: str, input_marks: Marks, build_fn: Callable[[], DataFrame]
    ) -> None:
        """Overwrite a table with ``build_fn()`` unless it is up to date with ``input_marks``."""
        if not self[name].reflects(input_marks):
            self[name].replace(build_fn(), input_marks)

    def refresh_list(
        self, name: str, input_marks: Marks, build_fn: Callable[[], DataFrame]
    ) -> None:
        """Like ``refresh`` for a table of distinct rows, but keep its version if no rows changed.

        A new version triggers expensive downstream rebuilds, so redelivered data must not bump it.
        """
        table = self[name]
        if table.reflects(input_marks):
            return
        new_df = build_fn()
        if table.exists:
            row_counts_df = (
                new_df.unionByName(table.read()).groupBy(*new_df.columns).count()
            )
            if row_counts_df.filter("count = 1").isEmpty():
                table.set_marks(input_marks)
                return
        table.replace(new_df, input_marks)

    def _note_days(self, name: str, version: int, partitions: list[str]) -> None:
        days_expr = f"explode(array({format_sql_list(partitions)})) AS {FOLDER_COLUMN}"
        self[_CHANGED_DAYS_TABLES[name]].append(
            self.spark.sql(f"SELECT {version} {BATCH_NUMBER_COLUMN}, {days_expr}")
        )


def _table_property(name: str) -> property:
    return property(lambda model: model.warehouse[name].read())


@dataclass(frozen=True)
class StoredModel:
    """A ``SalesModel`` backed by warehouse tables. Create a new instance after each load."""

    warehouse: Warehouse
    settings: Settings

    bronze_lines = _table_property("bronze_transactions")
    customers = _table_property("silver_customers")
    products = _table_property("silver_products")
    rates = _table_property("silver_exchange_rates")
    orders = _table_property("silver_orders")
    lines = _table_property("silver_transactions")
    quarantine = _table_property("silver_quarantine")
    dim_customer = _table_property("gold_dim_customer")
    dim_product = _table_property("gold_dim_product")
    dim_region = _table_property("gold_dim_region")
    dim_sales_rep = _table_property("gold_dim_sales_rep")
    fact = _table_property("gold_fact_sales")
    customer_totals = _table_property("mart_customer_segmentation")

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def sales(self) -> DataFrame:
        return self.fact

    @cached_property
    def lines_with_customer(self) -> DataFrame:
        return with_customer(self.lines, self.dim_customer)

    @cached_property
    def customer_months(self) -> DataFrame:
        monthly_df = self.warehouse["mart_customer_monthly"].read()
        return customer_months(
            monthly_df, "to_date(year_month || '-01')", "revenue_usd"
        )

    @cached_property
    def cleaner(self) -> LineCleaner:
        return LineCleaner(self.customers, self.products, self.rates, self.settings)
