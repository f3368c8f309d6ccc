"""Sales fact table: cleaned lines joined to the dimension versions effective on the sale date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.functions.dates import date_key
from martspark.functions.money import round_to_cents
from martspark.operators.joins import (
    EFFECTIVE_END_COL,
    EFFECTIVE_START_COL,
    lookup_with_missing_flag,
    effective_on_condition,
    union_by_name,
)
from martspark.operators.sieve import might_contain
from martspark.plans.dimensions import CUSTOMER_DIMENSION, get_current_versions
from martspark.plans.model import Dimensions
from martspark.plans.transactions import UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT
from martspark.runtime import is_broadcastable

UNMATCHED_FLAGS = (
    "no_calendar_day",
    "no_customer_version",
    "no_region",
    "no_sales_rep",
)

FACT_COLUMNS = (
    "transaction_id AS sales_key",
    "transaction_id",
    "order_id",
    "date_key",
    "customer_key",
    "product_key",
    "region_key",
    "sales_rep_key",
    "quantity",
    "gross_amount_usd",
    "discount_usd",
    "tax_usd",
    "net_sales",
    "cost_amount",
    "profit_amount",
    "currency",
    "fx_rate",
    "transaction_status",
    "transaction_date",
    "_ingestion_timestamp AS created_timestamp",
    "_ingestion_timestamp AS updated_timestamp",
)

_MIN_DATE = "DATE '0001-01-01'"

# Key by month so that one early sale does not send all lines of a skewed customer to the join.
_CUSTOMER_MONTH_KEY = "struct(customer_id, left(string(transaction_date), 7))"


def build_cost_periods(dim_product: DataFrame) -> DataFrame:
    """Build non-overlapping ``unit_cost`` periods that cover all dates for each product.

    A period uses its version's cost (``cost_source`` 'as_of'). If that cost is null, or the period
    precedes the first dated version, it falls back to the earliest version's cost ('earliest'), or
    to null ('none'). Resolving the fallback on the dimension lets the lines use one join, not two.
    """
    product_window = (
        f"OVER (PARTITION BY product_id ORDER BY {EFFECTIVE_START_COL} NULLS FIRST)"
    )

    def build_period_struct(start: str, end: str, version_cost: str) -> str:
        return f"named_struct('{EFFECTIVE_START_COL}', {start}, '{EFFECTIVE_END_COL}', {end}, 'own_cost', {version_cost})"

    backfill_period = build_period_struct(
        f"if(is_first, {_MIN_DATE}, NULL)",
        f"coalesce({EFFECTIVE_START_COL}, {EFFECTIVE_END_COL})",
        "NULL",
    )
    return (
        dim_product.selectExpr(
            "*",
            f"row_number() {product_window} = 1 AS is_first",
            f"first(cost) {product_window} AS first_cost",
            f"first({EFFECTIVE_START_COL}) {product_window} AS first_start",
        )
        .selectExpr(
            "product_id",
            "product_key",
            "first_cost",
            "first_start",
            f"inline(array({build_period_struct(EFFECTIVE_START_COL, EFFECTIVE_END_COL, 'cost')}, {backfill_period}))",
        )
        .filter(f"{EFFECTIVE_START_COL} IS NOT NULL")
        .selectExpr(
            "product_id",
            "product_key",
            EFFECTIVE_START_COL,
            EFFECTIVE_END_COL,
            "coalesce(own_cost, first_cost) AS unit_cost",
            """CASE WHEN own_cost IS NOT NULL THEN 'as_of'
                    WHEN first_cost IS NOT NULL THEN 'earliest'
                    ELSE 'none' END AS cost_source""",
            f"""CASE WHEN own_cost IS NOT NULL THEN {EFFECTIVE_START_COL}
                     WHEN first_cost IS NOT NULL THEN first_start END AS version_start""",
        )
    )


def build_customer_spans(dim_customer: DataFrame) -> DataFrame:
    """Return each customer's surrogate key and earliest effective date, ``customer_since``.

    Versions are contiguous and share the surrogate key, so a line only needs to join to this one
    row, however many versions its customer has.
    """
    customer_since = F.expr(f"min({EFFECTIVE_START_COL}) AS customer_since")
    return dim_customer.groupBy("customer_id", "customer_key").agg(customer_since)


def detect_customer_changes(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Return existing customers whose ``customer_since`` changed, with the earliest affected date.

    The fact table stores no customer attributes, so other customer changes do not affect it.
    """
    old_spans_df = build_customer_spans(old_dim).selectExpr(
        "customer_id", "customer_since AS before"
    )
    changed_df = (
        build_customer_spans(new_dim)
        .join(old_spans_df, "customer_id")
        .filter("NOT customer_since <=> before")
    )
    return changed_df.selectExpr(
        "customer_id", f"least(customer_since, before) AS {EFFECTIVE_START_COL}"
    )


def detect_product_changes(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Return changed cost periods and category changes (``recategorized``) of existing products."""
    old_periods_df = build_cost_periods(old_dim).selectExpr(
        "product_id",
        f"struct({EFFECTIVE_START_COL}, {EFFECTIVE_END_COL}, unit_cost) AS was",
    )
    cost_changes_df = (
        build_cost_periods(new_dim)
        .join(old_periods_df, "product_id")
        .filter("NOT unit_cost <=> was.unit_cost")
        .selectExpr(
            "product_id",
            f"greatest({EFFECTIVE_START_COL}, was.{EFFECTIVE_START_COL}) AS {EFFECTIVE_START_COL}",
            f"least({EFFECTIVE_END_COL}, was.{EFFECTIVE_END_COL}) AS {EFFECTIVE_END_COL}",
            "false AS recategorized",
        )
        .filter(
            f"{EFFECTIVE_END_COL} IS NULL OR {EFFECTIVE_START_COL} < {EFFECTIVE_END_COL}"
        )
    )
    category_cols = ("product_key", "product_category")
    category_diff_df = get_current_versions(new_dim, *category_cols).subtract(
        get_current_versions(old_dim, *category_cols)
    )
    recategorized_df = category_diff_df.join(old_dim, "product_key", "left_semi")
    return union_by_name(
        cost_changes_df,
        recategorized_df.selectExpr("product_key", "true AS recategorized"),
    )


def with_customer(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add ``customer_key`` and flag unknown customers and sale dates with no effective version."""
    joined_df = lookup_with_missing_flag(
        lines, build_customer_spans(dim_customer), "customer_id", UNKNOWN_CUSTOMER
    )
    has_no_version = F.expr("(transaction_date >= customer_since) IS NOT TRUE")
    return joined_df.withColumn("no_customer_version", has_no_version).drop(
        "customer_since"
    )


def may_miss_customer(lines: DataFrame, dim_customer: DataFrame) -> Column:
    """Build a prefilter predicate for the dated lines that need the ``with_customer`` join.

    Only each customer's first sale of a month is joined to the dimension. If a version covers that
    sale and its surrogate key equals the one derived from the id, ``with_confirmed_customer`` is
    correct for the whole month. ``transaction_date`` may still be a string.
    """
    by_customer_month = lines.groupBy(
        "customer_id", F.trunc("transaction_date", "month")
    )
    first_sales_df = by_customer_month.agg(
        F.min("transaction_date").alias("transaction_date")
    )
    has_key_mismatch = ~F.col("customer_key").eqNullSafe(CUSTOMER_DIMENSION.surrogate)
    unmatched_df = with_customer(first_sales_df, dim_customer).filter(
        F.col("no_customer_version") | has_key_mismatch
    )
    return might_contain(unmatched_df, _CUSTOMER_MONTH_KEY)


def with_confirmed_customer(lines: DataFrame) -> DataFrame:
    """Add the ``with_customer`` columns without a join, where ``may_miss_customer`` is false."""
    flags = dict.fromkeys((UNKNOWN_CUSTOMER, "no_customer_version"), F.lit(False))
    return lines.withColumns({"customer_key": CUSTOMER_DIMENSION.surrogate, **flags})


def with_unit_cost(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add the product key and unit cost as of the sale date, and flag lines with no match."""
    cost_periods_df = build_cost_periods(dim_product)
    is_effective = effective_on_condition("transaction_date")
    return lookup_with_missing_flag(
        lines, cost_periods_df, "product_id", UNKNOWN_PRODUCT, is_effective
    ).drop(EFFECTIVE_START_COL, EFFECTIVE_END_COL)


def get_matched_lines(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the lines that match the dimensions, with their region and sales rep keys.

    ``lines`` must be cleaned and have the ``with_customer`` columns.
    """
    matched_df = _with_unmatched_flags(lines, dimensions).filter(
        f"NOT ({' OR '.join(UNMATCHED_FLAGS)})"
    )
    excluded_cols = ", ".join(
        (*UNMATCHED_FLAGS, "customer_id", "region_id", "sales_rep_id", "net_sales_usd")
    )
    return matched_df.selectExpr(
        f"* EXCEPT ({excluded_cols})", "net_sales_usd AS net_sales"
    )


def get_unmatched_lines(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the lines that ``get_matched_lines`` excludes, with a flag for each failed lookup."""
    columns = (
        "transaction_id",
        "transaction_date",
        "customer_id",
        "region_id",
        "sales_rep_id",
    )
    unmatched_df = _with_unmatched_flags(lines, dimensions).filter(
        " OR ".join(UNMATCHED_FLAGS)
    )
    return unmatched_df.selectExpr(*columns, "net_sales_usd", *UNMATCHED_FLAGS)


def select_fact_columns(matched_df: DataFrame) -> DataFrame:
    """Project matched lines with the ``with_unit_cost`` columns to the fact schema.

    Profit is computed from the unrounded cost.
    """
    return matched_df.withColumns(
        {
            "date_key": date_key("transaction_date"),
            "cost_amount": round_to_cents("quantity * unit_cost"),
            "profit_amount": round_to_cents("net_sales - quantity * unit_cost"),
        }
    ).selectExpr(*FACT_COLUMNS)


def redundant_columns() -> dict[str, Column]:
    """Return expressions for the fact columns that can be derived from other columns."""
    date_expr = "make_date(date_key DIV 10000, date_key DIV 100 % 100, date_key % 100)"
    return {
        "transaction_id": F.col("sales_key"),
        "transaction_date": F.expr(date_expr),
        "updated_timestamp": F.col("created_timestamp"),
    }


def build_fact_sales(silver_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the sales fact table, with one row per silver line that matches the dimensions."""
    matched_df = get_matched_lines(
        _with_customer_prefiltered(silver_df, dimensions.dim_customer), dimensions
    )
    return select_fact_columns(with_unit_cost(matched_df, dimensions.dim_product))


def _with_customer_prefiltered(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    if is_broadcastable(build_customer_spans(dim_customer)):
        return with_customer(lines, dim_customer)
    needs_join = may_miss_customer(lines, dim_customer)
    joined_df = with_customer(lines.filter(needs_join), dim_customer)
    return joined_df.unionByName(with_confirmed_customer(lines.filter(~needs_join)))


def _with_unmatched_flags(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    regions_df = dimensions.dim_region.selectExpr("region_id", "region_key")
    sales_reps_df = dimensions.dim_sales_rep.selectExpr("sales_rep_id", "sales_rep_key")
    lines = lookup_with_missing_flag(lines, regions_df, "region_id", "no_region")
    lines = lookup_with_missing_flag(
        lines, sales_reps_df, "sales_rep_id", "no_sales_rep"
    )
    settings = dimensions.settings
    calendar_range = (
        f"DATE '{settings.calendar_start}' AND DATE '{settings.calendar_end}'"
    )
    return lines.selectExpr(
        "*", f"transaction_date NOT BETWEEN {calendar_range} AS no_calendar_day"
    )
