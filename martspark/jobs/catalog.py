"""Register warehouse tables in the Spark catalog so other sessions can query them by name.

They are registered as external tables over the warehouse directories, so no data is copied.
Visibility depends on the catalog: sessions of the same application by default, or all applications
with a metastore. A session that read a table before a load must run ``REFRESH TABLE`` afterwards.
"""

from __future__ import annotations

from martspark.functions.text import quoted, sql_text
from martspark.jobs.warehouse import Warehouse
from martspark.sources.folders import Folder
from martspark.sources.tables import Table

CATALOG_TABLE_NAMES = {
    "bronze.erp_customer": "bronze_customers",
    "bronze.erp_product": "bronze_products",
    "bronze.erp_region": "bronze_regions",
    "bronze.erp_sales_rep": "bronze_sales_reps",
    "bronze.erp_currency": "bronze_currencies",
    "bronze.sales_order": "bronze_orders",
    "bronze.sales_transaction": "bronze_transactions",
    "silver.customer": "silver_customers",
    "silver.product": "silver_products",
    "silver.exchange_rate": "silver_exchange_rates",
    "silver.sales_transaction": "silver_transactions",
    "silver.sales_order": "silver_orders",
    "silver.sales_quarantine": "silver_quarantine",
    "gold.dim_date": "gold_dim_date",
    "gold.dim_customer": "gold_dim_customer",
    "gold.dim_product": "gold_dim_product",
    "gold.dim_region": "gold_dim_region",
    "gold.dim_sales_rep": "gold_dim_sales_rep",
    "gold.fact_sales": "gold_fact_sales",
    "gold.data_quality_audit": "quality_audit",
    "gold.agg_revenue_daily": "mart_revenue_daily",
    "gold.agg_customer_monthly": "mart_customer_monthly",
    "gold.customer_segmentation": "mart_customer_segmentation",
    "gold.agg_product": "mart_product",
    "gold.budget_monthly": "mart_budget_monthly",
}


def publish_tables(warehouse: Warehouse) -> None:
    """Create missing catalog schemas and tables, and refresh the existing ones."""
    for catalog_name, table_name in CATALOG_TABLE_NAMES.items():
        if warehouse[table_name].exists:
            _register_table(catalog_name, warehouse[table_name])


def _register_table(name: str, table: Table) -> None:
    spark = table.spark
    location = Folder(table.spark, table.path).uri
    schema = name.partition(".")[0]
    schema_location = location.rpartition("/")[0]
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {sql_text(schema_location)}"
    )

    dtypes = dict(table.read().dtypes)
    comment = f"Stored in {location}"
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        if existing_table.tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is taken by a view or by a table that owns its data"
            )
        if (
            existing_table.description != comment
            or dict(spark.table(name).dtypes) != dtypes
        ):
            spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(
        f"{quoted(column)} {dtype}" for column, dtype in dtypes.items()
    )
    partition_cols = ", ".join(table.layout.partition_by)
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet
            {f"PARTITIONED BY ({partition_cols})" if partition_cols else ""}
            LOCATION {sql_text(location)} COMMENT {sql_text(comment)}""")
    spark.sql(
        f"REPAIR TABLE {name} SYNC PARTITIONS"
        if partition_cols
        else f"REFRESH TABLE {name}"
    )
