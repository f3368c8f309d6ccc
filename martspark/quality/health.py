"""Per-layer health checks and daily delivery volume monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.functions.money import round_to_cents, percent
from martspark.functions.parsing import decimal_number, strict_date
from martspark.operators.joins import union_by_name
from martspark.operators.scd2 import check_history
from martspark.plans.fact import get_unmatched_lines
from martspark.plans.model import SalesModel

# Raw values known to indicate a problem in the source system.
_SUSPECT_CURRENCY = "XYZ"
_SUSPECT_STATUS = "Shipped"

_BASELINE_WEEKS = 4


def source_health(model: SalesModel) -> DataFrame:
    """Return one row of data quality issue counts for the bronze lines, before cleaning."""
    transaction_date = strict_date("transaction_date")
    return model.bronze_lines.agg(
        F.expr("count(*) AS total_rows"),
        F.expr("count(DISTINCT transaction_id) AS distinct_txns"),
        F.expr("count(*) - count(DISTINCT transaction_id) AS duplicate_txns"),
        F.expr("count_if(customer_id IS NULL) AS null_customer"),
        F.count_if(decimal_number("quantity") < 0).alias("negative_qty"),
        F.count_if(transaction_date > model.settings.as_of).alias("future_dates"),
        F.expr(f"count_if(currency = '{_SUSPECT_CURRENCY}') AS invalid_currency"),
        F.expr(f"count_if(transaction_status = '{_SUSPECT_STATUS}') AS invalid_status"),
    )


def silver_health(model: SalesModel) -> DataFrame:
    """Return one row of uniqueness, completeness and validity metrics for the clean lines."""
    return model.lines.agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT transaction_id) AS distinct_txns"),
        F.expr("count_if(customer_id IS NULL) AS null_customer"),
        F.expr("count_if(net_sales_usd IS NULL) AS null_net_sales"),
        F.expr("count_if(quantity < 0) AS negative_qty"),
        round_to_cents("sum(net_sales_usd)").alias("net_sales_usd"),
    )


def fact_health(model: SalesModel) -> DataFrame:
    """Return one row with the fact table's distinct key counts, revenue, profit and margin."""
    return model.fact.agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT sales_key) AS distinct_sales"),
        F.expr("count(DISTINCT customer_key) AS customers"),
        F.expr("count(DISTINCT product_key) AS products"),
        F.expr("count(DISTINCT region_key) AS regions"),
        round_to_cents("sum(net_sales)").alias("net_revenue_usd"),
        round_to_cents("sum(profit_amount)").alias("profit_usd"),
        percent("sum(profit_amount)", "sum(net_sales)").alias("margin_pct"),
    )


def dimension_health(model: SalesModel) -> DataFrame:
    """Check that every ID in each SCD2 dimension has a contiguous history and a surrogate key."""
    return union_by_name(
        *(
            check_history(versions, f"{name}_id", f"{name}_key").selectExpr(
                f"'{name}' AS dimension", "*"
            )
            for name, versions in (
                ("customer", model.dim_customer),
                ("product", model.dim_product),
            )
        )
    )


def fact_unmatched_lines(model: SalesModel) -> DataFrame:
    """Return clean lines excluded from the fact table, with the dimension lookup that failed."""
    return get_unmatched_lines(model.lines_with_customer, model)


def delivery_volume_alerts(raw_lines: DataFrame) -> DataFrame:
    """Compare each day's row count with the average for the same weekday in the preceding weeks.

    Covers every date from the first delivery to the last, including dates with no delivery.
    """
    daily_counts = raw_lines.groupBy("dt").agg(
        F.count("*").alias("lines"),
        F.count_if(strict_date("transaction_date") < F.col("dt")).alias("late"),
    )
    gap_filled = (
        daily_counts.selectExpr(
            "*", "coalesce(lead(dt) OVER (ORDER BY dt) - 1, dt) AS quiet_until"
        )
        .selectExpr("*", "explode(sequence(dt, quiet_until)) AS day")
        .selectExpr(
            "day AS dt",
            "if(day = dt, lines, 0) AS rows_received",
            "if(day = dt, late, 0) AS late_rows",
        )
    )
    lag_sum_sql = " + ".join(
        f"lag(rows_received, {7 * week}) OVER (ORDER BY dt)"
        for week in range(1, _BASELINE_WEEKS + 1)
    )
    with_baseline = gap_filled.selectExpr(
        "*", f"({lag_sum_sql}) / {_BASELINE_WEEKS} AS expected_rows"
    )
    return with_baseline.selectExpr(
        "*",
        """CASE WHEN rows_received = 0 THEN 'MISSING'
                WHEN rows_received < expected_rows / 2 THEN 'LOW'
                WHEN rows_received > expected_rows * 2 THEN 'HIGH'
                ELSE 'OK' END AS alert""",
    )
