"""Definitions and schemas of the datasets exported by the ERP system."""

from __future__ import annotations

from dataclasses import dataclass, replace

# All other payload columns are read as strings.
INTEGER_COLUMNS = frozenset({"order_id"})


@dataclass(frozen=True)
class Dataset:
    """Metadata for a single ERP export.

    Attributes:
        name: dataset name used in reports and error messages.
        folder: source file directory, relative to the landing zone.
        export: table name within the Parquet export directory.
        table: target bronze table.
        columns: payload columns in export order, starting with the natural key.
        file_format: ``csv`` with a header row, or ``json`` with one object per line.
        daily: whether files arrive in ``dt=yyyy-MM-dd`` partitions, which adds a ``dt`` column.
        is_update: whether this is an optional change feed that is merged into its master table.
        undated: whether this is a small reference table without change dates, in which the most
            recently delivered record takes precedence.
    """

    name: str
    folder: str
    export: str
    table: str
    columns: tuple[str, ...]
    file_format: str = "csv"
    daily: bool = False
    is_update: bool = False
    undated: bool = False

    @property
    def key(self) -> str:
        """Name of the natural key column."""
        return self.columns[0]

    @property
    def schema(self) -> str:
        """DDL schema string for the payload columns, plus ``dt`` for daily datasets."""
        fields = [
            f"{name} {'bigint' if name in INTEGER_COLUMNS else 'string'}"
            for name in self.columns
        ]
        return ", ".join([*fields, "dt date"] if self.daily else fields)


CUSTOMER = Dataset(
    name="customer",
    folder="erp/customer",
    export="erp_customers",
    table="bronze_customers",
    columns=(
        "customer_id",
        "customer_name",
        "customer_type",
        "customer_segment",
        "country",
        "state",
        "city",
        "region",
        "industry",
        "sales_rep_id",
        "customer_status",
        "created_date",
        "updated_date",
    ),
)
PRODUCT = Dataset(
    name="product",
    folder="erp/product",
    export="erp_products",
    table="bronze_products",
    columns=(
        "product_id",
        "product_name",
        "product_category",
        "product_subcategory",
        "brand",
        "unit_price",
        "cost",
        "product_status",
        "effective_date",
        "updated_date",
    ),
)
REGION = Dataset(
    name="region",
    folder="erp/region",
    export="erp_regions",
    table="bronze_regions",
    columns=("region_id", "region_name", "country", "state", "territory"),
    file_format="json",
    undated=True,
)
SALES_REP = Dataset(
    name="sales_rep",
    folder="erp/sales_rep",
    export="erp_sales_reps",
    table="bronze_sales_reps",
    columns=(
        "sales_rep_id",
        "sales_rep_name",
        "region_id",
        "sales_rep_email",
        "hire_date",
        "status",
    ),
    undated=True,
)
CURRENCY = Dataset(
    name="currency",
    folder="erp/currency",
    export="erp_currencies",
    table="bronze_currencies",
    columns=(
        "currency_code",
        "currency_name",
        "exchange_rate_to_usd",
        "effective_date",
    ),
    undated=True,
)
ORDER = Dataset(
    name="order",
    folder="orders",
    export="erp_orders",
    table="bronze_orders",
    columns=(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "total_amount",
        "currency",
        "region_id",
        "sales_rep_id",
        "source_system",
    ),
    daily=True,
)
TRANSACTION = Dataset(
    name="transaction",
    folder="transactions",
    export="erp_transactions",
    table="bronze_transactions",
    columns=(
        "transaction_id",
        "order_id",
        "transaction_date",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        "tax",
        "gross_amount",
        "net_amount",
        "currency",
        "region_id",
        "sales_rep_id",
        "transaction_status",
        "source_system",
    ),
    daily=True,
)
CUSTOMER_UPDATE = replace(
    CUSTOMER,
    name="customer_update",
    folder="erp/customer_updates",
    export="erp_customer_updates",
    is_update=True,
)
PRODUCT_UPDATE = replace(
    PRODUCT,
    name="product_update",
    folder="erp/product_updates",
    export="erp_product_updates",
    is_update=True,
)
RATE_CORRECTION = replace(
    CURRENCY, name="rate_correction", export="erp_rate_corrections"
)

SOURCES = (CUSTOMER, PRODUCT, REGION, SALES_REP, CURRENCY, ORDER, TRANSACTION)
UPDATE_FEEDS = (CUSTOMER_UPDATE, PRODUCT_UPDATE)
