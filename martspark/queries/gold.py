"""Dimensions, their SCD2 history and the sales fact table, built from a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.functions.money import round_to_cents
from martspark.jobs.gold import fact_table, load_dimension
from martspark.jobs.warehouse import Warehouse
from martspark.operators import scd2
from martspark.operators.joins import (
    EFFECTIVE_END_COL,
    EFFECTIVE_START_COL,
    union_by_name,
)
from martspark.operators.merge import replace_by_key
from martspark.plans.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    VersionedDimension,
    customer_history,
)
from martspark.plans.fact import with_unit_cost
from martspark.plans.views import ExportModel
from martspark.queries import DEFAULTS
from martspark.settings import Settings


def gold_dim_customer(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the customer dimension from master data, then apply the change feed as SCD2."""
    return _load_dimension_with_updates(
        CUSTOMER_DIMENSION,
        ExportModel(spark, folder, settings).customer_feeds,
        settings,
    )


def gold_dim_product(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the product dimension from master data, then apply the change feed as SCD2."""
    return _load_dimension_with_updates(
        PRODUCT_DIMENSION, ExportModel(spark, folder, settings).product_feeds, settings
    )


def gold_dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Write the region dimension with surrogate keys that are stable across reloads."""
    regions = ExportModel(spark, folder, DEFAULTS).dim_region
    return Warehouse.scratch(spark)["gold_dim_region"].replace(regions).read()


def gold_dim_sales_rep(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales rep dimension with surrogate keys that are stable across reloads."""
    reps = ExportModel(spark, folder, DEFAULTS).dim_sales_rep
    return Warehouse.scratch(spark)["gold_dim_sales_rep"].replace(reps).read()


def scd2_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect new and changed customers and products, and report which attributes changed."""
    model = ExportModel(spark, folder, DEFAULTS)
    return _union_dimension_results(
        customer=CUSTOMER_DIMENSION.pending_changes(model.customer_feeds),
        product=PRODUCT_DIMENSION.pending_changes(model.product_feeds),
    )


def scd2_run_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the versions expired and inserted per dimension when the change feeds are loaded."""
    after = ExportModel(spark, folder, settings)
    before = after.at_first_load(settings.as_of)
    return _union_dimension_results(
        customer=scd2.summarize_load(
            before.dim_customer, after.dim_customer, "customer_id"
        ),
        product=scd2.summarize_load(
            before.dim_product, after.dim_product, "product_id"
        ),
    )


def scd2_version_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full history of customers with more than one version."""
    customers = ExportModel(spark, folder, settings).dim_customer
    versions = scd2.get_changed_histories(customers, "customer_id")
    attribute_cols = ("customer_name", "region", "state", "customer_status")
    return versions.select(
        "customer_id",
        "version_number",
        *attribute_cols,
        EFFECTIVE_START_COL,
        EFFECTIVE_END_COL,
        "is_current",
    )


def scd2_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the customer history as if every dated record had been applied by a daily load."""
    history = customer_history(ExportModel(spark, folder, DEFAULTS).customer_feeds)
    return Warehouse.scratch(spark)["gold_customer_history"].replace(history).read()


def gold_fact_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert clean lines into the sales fact table with their dimension keys, cost and profit."""
    model = ExportModel(spark, folder, settings)
    table = fact_table(Warehouse.scratch(spark))
    replace_by_key(table, model.lines, "transaction_id", model.fact)
    return table.read().drop("created_timestamp", "updated_timestamp")


def fact_clustered_layout(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the full fact table clustered by date and customer, and return its control totals."""
    table = fact_table(Warehouse.scratch(spark))
    clustered_fact = table.replace(
        ExportModel(spark, folder, settings).fact, ranged=True
    ).read()
    return clustered_fact.groupBy("date_key", "customer_key").agg(
        F.count("*").alias("line_items"),
        round_to_cents("sum(net_sales)").alias("revenue_usd"),
    )


def asof_product_cost(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each clean line's point-in-time unit cost and the product version it came from."""
    model = ExportModel(spark, folder, settings)
    line_cols = ("transaction_id", "product_id", "transaction_date")
    lines_with_cost = with_unit_cost(model.lines, model.dim_product)
    return lines_with_cost.select(
        *line_cols, "unit_cost", "cost_source", "version_start"
    )


def _load_dimension_with_updates(
    dimension: VersionedDimension, feeds: DataFrame, settings: Settings
) -> DataFrame:
    warehouse = Warehouse.scratch(feeds.sparkSession)
    for records in (feeds.filter("NOT _is_update"), feeds):
        load_dimension(warehouse, dimension, dimension.master.latest(records), settings)
    return warehouse[f"gold_dim_{dimension.name}"].read()


def _union_dimension_results(**results: DataFrame) -> DataFrame:
    labelled = (
        df.selectExpr(f"'{name}' AS dimension", "*") for name, df in results.items()
    )
    return union_by_name(*labelled)
