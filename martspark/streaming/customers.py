"""Maintain customer history from a stream of change records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martspark.jobs.warehouse import Warehouse
from martspark.operators.merge import recompute_changed_keys
from martspark.plans.bronze import new_batch_id, add_ingestion_metadata
from martspark.plans.dimensions import customer_history
from martspark.sources.datasets import CUSTOMER, CUSTOMER_UPDATE
from martspark.streaming.batches import drain


def stream_customer_history(
    warehouse: Warehouse, master_df: DataFrame, updates_stream: DataFrame
) -> None:
    """Initialize ``gold_customer_history`` from ``master_df`` and apply ``updates_stream`` to it.

    A late-arriving change can precede existing versions and turn a no-op record into a real
    change. All records are therefore logged, and the history of each batch's customers is
    replayed from the log.
    """
    customer_log = warehouse["bronze_customer_log"]
    history_table = warehouse["gold_customer_history"]
    if not customer_log.exists:
        customer_log.replace(
            add_ingestion_metadata(master_df, CUSTOMER, new_batch_id())
        )
    if not history_table.exists:
        history_table.replace(customer_history(customer_log.read()))

    def process_batch(batch_df: DataFrame) -> None:
        previous_version = customer_log.state.version
        customer_log.append(
            add_ingestion_metadata(batch_df, CUSTOMER_UPDATE, new_batch_id())
        )
        recompute_changed_keys(
            history_table,
            customer_log,
            customer_log.since(previous_version),
            CUSTOMER.key,
            customer_history,
        )

    drain(updates_stream, warehouse.checkpoint("customer_history"), process_batch)
