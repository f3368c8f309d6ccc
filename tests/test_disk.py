"""Test how many bytes per row the loads write to disk, using a low broadcast join threshold."""

import random
from contextlib import contextmanager, suppress
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from martspark import Settings
from martspark.jobs.warehouse import Warehouse
from martspark.operators import merge
from martspark.plans.fact import build_fact_sales
from martspark.plans.marts import build_product_performance
from martspark.plans.views import ExportModel
from martspark.queries import sql
from martspark.queries.customers import revenue_before_after_move, revenue_bridge
from martspark.queries.gold import fact_clustered_layout, gold_fact_sales
from martspark.queries.revenue import margin_waterfall, revenue_kpi_cards
from martspark.reports.revenue import revenue_trend
from martspark.sources.datasets import (
    CURRENCY,
    CUSTOMER,
    CUSTOMER_UPDATE,
    PRODUCT,
    TRANSACTION,
)
from martspark.sources.tables import Layout, Table
from tests import shop
from tests.support import assert_matches_sql, collect_multiset, connect_duckdb

NUM_ROWS = 20_000


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    return session


@pytest.fixture
def warehouse(session, tmp_path):
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def model(session, tmp_path_factory):
    """Extend the test shop with synthetic lines, including duplicates, conflicts and unknown customers."""
    lines = [
        shop.make_order_line(f"T{n}", customer_id=f"C{100 + n}")
        for n in range(NUM_ROWS)
    ]
    lines += lines[:150] + [line | {"tax": "1"} for line in lines[150:300]]
    lines += [line | {"customer_id": "C1"} for line in lines[NUM_ROWS - 20 : NUM_ROWS]]
    lines.append(shop.make_order_line("nobody", customer_id=None))
    customers = [shop.make_customer(f"C{100 + n}") for n in range(NUM_ROWS - 250)]
    extra_rows = {TRANSACTION: lines, CUSTOMER: [*customers, shop.make_customer(None)]}
    exports_dir = shop.write_exports(tmp_path_factory.mktemp("exports"), extra_rows)
    return ExportModel(session, exports_dir, Settings(shop.SECOND_LOAD))


def assert_shuffle_limit(session, bytes_per_row):
    disk_manager = (
        session._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return writing_at_most(
        list(disk_manager.localDirsString()), "shuffle_*.data", bytes_per_row
    )


@contextmanager
def writing_at_most(folders, pattern, bytes_per_row):
    """Assert that matching files created in the block total at most ``bytes_per_row * NUM_ROWS`` bytes."""

    def get_file_sizes():
        sizes = {}
        for path in (
            path for folder in folders for path in Path(folder).rglob(pattern)
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    sizes_before = get_file_sizes()
    yield
    bytes_written = sum(
        size for path, size in get_file_sizes().items() if path not in sizes_before
    )
    assert bytes_written / NUM_ROWS <= bytes_per_row


def get_dir_size(folder):
    return sum(
        path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    )


def generate_wide_rows(session, start, stop, n_expr):
    """Generate rows with a 256-byte payload that shuffle compression cannot shrink."""
    payload_expr = "sha2(string(id), 512) || sha2(string(-id), 512) AS payload"
    return session.range(start, stop).selectExpr(
        "xxhash64(id) AS k", "0 AS p", f"{n_expr} n", payload_expr
    )


def assert_matches_reference_sql(df, model, query_name):
    connection = connect_duckdb(model.folder)
    statement = sql.statement(query_name)
    assert_matches_sql(
        df.select(*connection.sql(statement).columns), connection, statement
    )


def test_upsert_shuffles_unchanged_rows_only_for_the_write(session, tmp_path):
    table = Table(session, str(tmp_path / "table"), Layout(("p",)))
    table.replace(generate_wide_rows(session, 0, NUM_ROWS, 1))
    updates_df = generate_wide_rows(session, 0, 1000, 2)
    with assert_shuffle_limit(session, 400):
        merge.replace_by_key(table, updates_df, "k", updates_df)
    assert collect_multiset(table.read(), "n") == {(1,): NUM_ROWS - 1000, (2,): 1000}


def test_merge_compares_full_ranks_only_for_existing_keys(session, tmp_path):
    table = Table(session, str(tmp_path / "table"), Layout(("p",)))
    table.replace(generate_wide_rows(session, 0, NUM_ROWS // 2, 1))
    incoming_df = generate_wide_rows(
        session, NUM_ROWS // 2 - 1000, NUM_ROWS, "int(id % 2 * 2)"
    )
    with assert_shuffle_limit(session, 400):
        merge.merge_by_rank(table, incoming_df, ["k"], ["p", "n", "payload"])
    assert collect_multiset(table.read(), "n") == {(0,): 5000, (1,): 9500, (2,): 5500}


def test_recomputed_rows_are_compared_only_for_existing_keys(session, tmp_path):
    source = Table(session, str(tmp_path / "source")).replace(
        generate_wide_rows(session, 0, NUM_ROWS, 1)
    )
    target = Table(session, str(tmp_path / "target"), Layout(("p",)))
    target.replace(generate_wide_rows(session, 0, NUM_ROWS // 2, "int(id % 2)"))
    updates_df = generate_wide_rows(session, NUM_ROWS // 2 - 1000, NUM_ROWS, 1)
    with assert_shuffle_limit(session, 700):
        merge.recompute_changed_keys(target, source, updates_df, "k", lambda df: df)
    assert collect_multiset(target.read(), "n") == {(0,): 4500, (1,): NUM_ROWS - 4500}


def test_partition_rewrite_copies_unchanged_rows_without_shuffle(session, tmp_path):
    table = Table(
        session, str(tmp_path / "table"), Layout(("p",), ("k",), numbered=True)
    )
    table.replace(generate_wide_rows(session, 0, NUM_ROWS, 1))
    updates_df = generate_wide_rows(session, 0, 1000, 2)
    with assert_shuffle_limit(session, 80):
        merge.replace_by_key(table, updates_df, "k", updates_df)
    assert collect_multiset(table.read(), "n", "_batch_number") == {
        (1, 1): NUM_ROWS - 1000,
        (2, 2): 1000,
    }


def test_partition_rewrite_compacts_small_files(session, tmp_path):
    table = Table(session, str(tmp_path / "table"), Layout(("p",)))
    for start in (0, 2, 4):
        table.append(generate_wide_rows(session, start, start + 2, 1))
    updates_df = generate_wide_rows(session, 0, 1, 2)
    merge.replace_by_key(table, updates_df, "k", updates_df)
    assert (
        collect_multiset(table.read(), "n") == {(1,): 5, (2,): 1}
        and len(table.read().inputFiles()) == 1
    )


@pytest.fixture(scope="module")
def busy_model(session, tmp_path_factory):
    """Build a skewed model: one customer has half the lines, and a few lines predate their customer."""
    rng = random.Random(11)

    def make_line(n):
        amount_columns = ("discount", "tax", "gross_amount", "net_amount")
        return shop.make_order_line(
            f"T{n % (NUM_ROWS - 250)}",
            order_id=rng.getrandbits(60),
            transaction_date=(
                f"2026-0{1 + n * 7 // NUM_ROWS}-15" if n % 397 else "2024-12-31"
            ),
            customer_id=f"C{100 + n % 2 * (n // 70)}",
            product_id=f"P{100 + n // 3 % 300}",
            **{name: str(rng.randrange(10**8) / 100) for name in amount_columns},
        )

    extra_rows = {
        TRANSACTION: [make_line(n) for n in range(NUM_ROWS)],
        CUSTOMER: [shop.make_customer(f"C{100 + n}") for n in range(600) if n != 1],
        PRODUCT: [
            shop.make_product(f"P{100 + n}", cost=str(n)) for n in range(600) if n != 1
        ],
    }
    exports_dir = shop.write_exports(tmp_path_factory.mktemp("busy"), extra_rows)
    return ExportModel(session, exports_dir, Settings(shop.SECOND_LOAD))


def test_fact_looks_up_customer_key_from_dimension(busy_model):
    rekeyed_model = replace(busy_model)
    key_expr = F.expr("if(customer_id = 'C100', -7, customer_key)")
    vars(rekeyed_model)["dim_customer"] = busy_model.dim_customer.withColumn(
        "customer_key", key_expr
    )
    key_counts = collect_multiset(
        build_fact_sales(busy_model.lines, rekeyed_model), "customer_key"
    )
    assert key_counts[-7,] > NUM_ROWS / 3 and not key_counts[100,]


def assert_query_shuffles_at_most(query, model, bytes_per_row):
    with assert_shuffle_limit(model.spark, bytes_per_row):
        assert_matches_reference_sql(
            query(model.spark, model.folder), model, query.__name__
        )


def test_partitioned_write_preserves_arbitrary_strings(session, tmp_path):
    # Synthetic strings, including a control character and invalid UTF-8 bytes.
    strings_expr = (
        "explode(array('é', '', NULL, 'a' || char(31), string(X'C3'), string(X'A9')))"
    )
    df = session.sql(f"SELECT 0 AS p, {strings_expr} AS joined").selectExpr(
        "*", f"{strings_expr} AS `c.1`"
    )
    table = Table(session, str(tmp_path / "table"), Layout(("p",))).replace(df)
    hex_exprs = "hex(joined)", "hex(`c.1`)"
    assert collect_multiset(table.read(), *hex_exprs) == collect_multiset(
        df, *hex_exprs
    )


def test_range_partition_size_does_not_grow_with_clustered_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k")

    def measure_max_rows_per_file(num_rows):
        generate_wide_rows(session, 0, num_rows, 1).write.parquet(
            str(tmp_path / f"rows{num_rows}")
        )
        table = Table(
            session, str(tmp_path / f"table{num_rows}"), Layout(("p",), ("k",))
        )
        table.replace(
            session.read.parquet(str(tmp_path / f"rows{num_rows}")), ranged=True
        )
        rows_per_file = collect_multiset(table.read(), "input_file_name()")
        assert rows_per_file.total() == num_rows
        return max(rows_per_file.values())

    assert measure_max_rows_per_file(NUM_ROWS) < 2 * measure_max_rows_per_file(
        NUM_ROWS // 4
    )
