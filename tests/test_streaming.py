"""Test that streaming results match batch results despite out-of-order data and restarts."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from martspark import Settings
from martspark.plans.bronze import drop_metadata_columns
from martspark.plans.views import ExportModel
from martspark.queries import sql
from martspark.sources.datasets import CUSTOMER, CUSTOMER_UPDATE, ORDER, TRANSACTION
from martspark.sources.exports import stream_export
from martspark.streaming.customers import stream_customer_history
from martspark.streaming.orders import stream_orders
from tests import shop
from tests.shop import SECOND_LOAD
from tests.support import (
    assert_rows_equal,
    stop_before_publishing,
)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    exports_dir = shop.write_exports(tmp_path_factory.mktemp("exports"))
    return ExportModel(spark, exports_dir, Settings(SECOND_LOAD))


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that writes one Parquet file per batch and returns a stream over the files."""
    source_dir = tmp_path / "stream"
    source_dir.mkdir()

    def write_batches(dataset, *batches):
        for rows in batches:
            file_name = f"{len(list(source_dir.iterdir()))}.parquet"
            pq.write_table(shop.to_arrow_table(dataset, rows), source_dir / file_name)
        return stream_export(spark, str(source_dir), dataset, files_per_batch=1)

    return write_batches


def test_late_arriving_change_turns_no_op_update_into_new_version(
    warehouse, model, send
):
    def run_stream(*batches):
        updates_df = send(CUSTOMER_UPDATE, *batches)
        stream_customer_history(warehouse, model.received(CUSTOMER), updates_df)
        versions_df = (
            warehouse["gold_customer_history"].read().filter("customer_id = 'C5'")
        )
        return versions_df.selectExpr(
            "city", "string(effective_start_date)", "is_current"
        )

    no_op_update = shop.make_customer("C5", updated_date="2026-05-01")
    assert_rows_equal(run_stream([no_op_update]), ("Lantern", "2025-01-01", True))
    with stop_before_publishing(warehouse["gold_customer_history"]):
        run_stream(
            [shop.make_customer("C5", city="Harbour", updated_date="2026-02-01")]
        )
    assert_rows_equal(
        run_stream(),
        ("Lantern", "2025-01-01", False),
        ("Harbour", "2026-02-01", False),
        ("Lantern", "2026-05-01", True),
    )
