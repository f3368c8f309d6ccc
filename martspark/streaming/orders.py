"""Maintain silver orders from a stream of order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martspark.jobs.warehouse import Warehouse
from martspark.operators.dedup import deduplicate_by_rank
from martspark.operators.merge import recompute_changed_keys
from martspark.plans.bronze import (
    EARLIEST_DELIVERY_RANK,
    new_batch_id,
    add_ingestion_metadata,
)
from martspark.plans.orders import get_latest_headers
from martspark.sources.datasets import ORDER
from martspark.streaming.batches import drain

# Equivalent to the record hash as a deduplication key, and these columns are shuffled anyway.
_PAYLOAD_COLUMNS = ("_content_key", *ORDER.columns)


def stream_orders(
    warehouse: Warehouse, headers_stream: DataFrame, rates_df: DataFrame
) -> None:
    """Upsert the latest header of each order into ``silver_orders``, regardless of arrival order.

    Comparing against the stored header is not enough. If an earlier delivery of it arrives late,
    the stored header was only a duplicate, and one it had superseded becomes the latest. All
    headers are therefore logged, and each batch's orders are recomputed from the log.
    """
    order_log = warehouse["bronze_order_log"]

    def select_latest_headers(headers_df: DataFrame) -> DataFrame:
        return get_latest_headers(
            deduplicate_by_rank(
                headers_df, _PAYLOAD_COLUMNS, [EARLIEST_DELIVERY_RANK, "_batch_id"]
            ),
            rates_df,
        )

    def process_batch(batch_df: DataFrame) -> None:
        previous_version = order_log.state.version
        order_log.append(add_ingestion_metadata(batch_df, ORDER, new_batch_id()))
        recompute_changed_keys(
            warehouse["silver_orders"],
            order_log,
            order_log.since(previous_version),
            ORDER.key,
            select_latest_headers,
        )

    drain(headers_stream, warehouse.checkpoint("orders"), process_batch)
