"""Silver order headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.functions.dates import year_month
from martspark.functions.hashing import record_hash
from martspark.functions.parsing import decimal_number, strict_date
from martspark.functions.text import upper_label
from martspark.operators.dedup import deduplicate_by_rank
from martspark.plans.bronze import METADATA_COLUMNS
from martspark.plans.masters import convert_to_usd
from martspark.sources.datasets import ORDER

ORDER_BUCKET_COL = "_order_bucket"
_IDS_PER_BUCKET, _BUCKETS = 2**20, 1024

# Files outside a date partition have no delivery date, so they are ranked by ingestion timestamp.
_LATEST_HEADER_RANK = (
    "dt",
    "if(dt IS NULL, _ingestion_timestamp, NULL)",
    *ORDER.columns[1:],
)


def order_bucket() -> Column:
    """Return the order's bucket within its month partition.

    Consecutive ids share a bucket, so a load touches few partitions.
    """
    return F.expr(f"int(pmod({ORDER.key} DIV {_IDS_PER_BUCKET}, {_BUCKETS}))")


def get_latest_headers(bronze_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return each order's latest delivered header that has a parseable, non-negative total.

    ``bronze_df`` must hold each payload once, under its first delivery date; otherwise a
    redelivered old header would replace a newer one. Month and bucket are the output's partition
    columns.
    """
    total_amount = decimal_number("total_amount")
    headers_df = bronze_df.selectExpr(*ORDER.columns, "dt", *METADATA_COLUMNS).filter(
        f"{ORDER.key} IS NOT NULL"
    )
    latest_df = deduplicate_by_rank(
        headers_df.filter(total_amount >= 0), [ORDER.key], _LATEST_HEADER_RANK
    )
    typed_df = latest_df.withColumns(
        {
            "order_date": strict_date("order_date"),
            "order_status": upper_label("order_status"),
            "total_amount": total_amount,
            # Recompute the hash rather than shuffle it, as it is larger than the header itself.
            "_record_hash": record_hash(ORDER.columns),
        }
    )
    return (
        convert_to_usd(typed_df, rates_df, total_amount_usd="total_amount")
        .drop("fx_rate")
        .withColumn(
            "order_month", F.coalesce(year_month("order_date"), F.lit("unknown"))
        )
        .withColumn(ORDER_BUCKET_COL, order_bucket())
    )
