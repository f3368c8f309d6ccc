"""Tests for table storage and merge operations."""

from itertools import count, pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martspark.operators import merge
from martspark.sources.folders import Folder
from martspark.sources.tables import Layout, Table
from tests.support import (
    assert_rows_equal,
    list_data_files,
    create_df,
    collect_scan_metrics,
    stop_before_publishing,
    written_folders,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), Layout(("p",)))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "k string, p string, n int", *values)


def test_missing_table_raises_and_empty_table_keeps_schema(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(rows()).read().columns == ["k", "p", "n"]
    assert_rows_equal(table.read())


def test_interrupted_write_preserves_previous_rows(spark, table, rows):
    table.replace(rows(("a", "x", 1)))
    with stop_before_publishing(table):
        table.replace(rows(("b", "y", 2)))
    assert_rows_equal(Table(spark, table.path, table.layout).read(), ("a", "x", 1))
    assert_rows_equal(spark.read.parquet(table.path), ("a", 1, "x"))


@pytest.mark.parametrize("whole", [False, True])
def test_commit_interrupted_after_any_move_is_recovered_on_reopen(
    spark, tmp_path, rows, whole
):
    old_rows = [("stays", "x", 1), ("goes", "y", 1), ("changes", "z", 1)]
    new_rows = [("joins", "x", 2), ("changes", "z", 2), ("opens", "w", 2)]
    original_move = Folder.move
    for max_moves in count(1):
        table = Table(spark, str(tmp_path / str(max_moves)), Layout(("p",))).replace(
            rows(*old_rows)
        )
        move_counter = count(1)

        def move_or_raise(*args):
            if next(move_counter) > max_moves:
                raise InterruptedError
            original_move(*args)

        try:
            with patch.object(Folder, "move", move_or_raise):
                (
                    table.replace(rows(*new_rows))
                    if whole
                    else table.swap(["p=y", "p=z"], rows(*new_rows))
                )
            break
        except InterruptedError:
            with pytest.raises(RuntimeError, match="is being written"):
                Table(spark, table.path, table.layout, read_only=True).read()
        reopened = Table(spark, table.path, table.layout)
        assert_rows_equal(reopened.read(), *new_rows, *([] if whole else old_rows[:1]))
        assert reopened.state.version == 2
    assert max_moves > 3


def test_direct_parquet_read_returns_current_rows_and_old_files_are_retained(
    spark, table, rows, tmp_path
):
    initial_files = list_data_files(table.replace(rows(("a", None, 1), ("b", "x", 1))))
    table.replace(table.read().withColumn("n", F.col("n") + 1))
    merge.merge_by_rank(table, rows(("a", "y", 3), ("c", "x", 0)), ["k"], ["n"])
    assert_rows_equal(
        spark.read.parquet(table.path), ("a", 3, "y"), ("b", 2, "x"), ("c", 0, "x")
    )
    assert {path.name for path in initial_files} <= {
        path.name for path in tmp_path.rglob("*.parquet")
    }


def test_append_evolves_schema_and_assigns_batch_numbers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), Layout(numbered=True))
    table.append(rows(("a", "x", 1)), {"source": 1})
    table.append(rows(("b", "x", 2)).withColumn("note", F.lit("new")))
    table.append(rows().withColumn("unused", F.lit(0)), {"other": 5})
    assert table.state.version == 2 and table.reflects({"source": 1, "other": 5})
    assert_rows_equal(
        table.read(), ("a", "x", 1, 1, None, None), ("b", "x", 2, 2, "new", None)
    )
    assert_rows_equal(table.since(1).select("k"), ("b",))


def test_insert_if_absent_skips_existing_keys(table, rows):
    merge.insert_if_absent(table, rows(("a", None, 1)), ["k"])
    merge.insert_if_absent(table, rows(("a", "y", 2), ("b", "y", 3)), ["k"])
    with written_folders(table) as written_partitions:
        merge.insert_if_absent(table, rows(("b", "z", 4)), ["k"])
    assert not written_partitions
    assert_rows_equal(table.read(), ("a", None, 1), ("b", "y", 3))


def test_key_lookup_skips_files_outside_key_range(spark, table, rows):
    column_exprs = (
        "format_string('T%05d', id) AS k",
        "string(id DIV 1000) AS p",
        "1 AS n",
    )
    table.replace(spark.range(20_000).selectExpr(*column_exprs))
    lookup_df = rows(("T07010", "any", 2), ("T07990", "any", 2))
    assert merge.find_partitions_with_keys(table, lookup_df, "k") == ["p=7"]
    assert (
        collect_scan_metrics(
            table.read().filter(merge.key_range_filter(lookup_df, "k"))
        )[1]
        == 1000
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_merge_by_rank_is_order_independent_and_idempotent(table, rows, order):
    batches = [
        rows(("moves", "old", 1), ("tied", "x", 5), ("unranked", "z", None)),
        rows(("moves", "new", 2), ("tied", "y", 5), ("unranked", "x", 0)),
    ]
    for batch_index in order:
        merge.merge_by_rank(table, batches[batch_index], ["k"], ["n", "p"])
    assert_rows_equal(
        table.read(), ("moves", "new", 2), ("tied", "y", 5), ("unranked", "x", 0)
    )
    assert "p=old" not in {str(path.parent) for path in list_data_files(table)}


def test_merge_by_rank_rewrites_only_partitions_with_superseded_rows(table, rows):
    table.replace(rows(("a", "x", 5), ("b", "y", 5), ("c", "z", 5)))
    source_df = rows(("a", "x", 6), ("b", "y", 4), ("c", "z", 5))
    with written_folders(table) as written_partitions:
        merge.merge_by_rank(table, source_df, ["k"], ["n", "p"])
    assert written_partitions == {"p=x"}
    assert_rows_equal(table.read(), ("a", "x", 6), ("b", "y", 5), ("c", "z", 5))


def test_upsert_writes_only_columns_shared_by_source_and_target(spark, table, rows):
    merge.upsert(table, rows(("a", "x", 1), ("b", "x", 2)), ["k"], ["n"])
    source_df = create_df(
        spark, "k string, n int, sent int", ("a", 7, 1), ("a", None, 2), ("c", 3, 1)
    )
    for _ in range(2):
        merge.upsert(table, source_df, ["k"], ["sent"])
        assert_rows_equal(table.read(), ("a", "x", None), ("b", "x", 2), ("c", None, 3))


@pytest.mark.parametrize("ranged", [False, True])
def test_clustered_files_are_sorted_and_range_partitioning_balances_skew(
    spark, tmp_path, ranged
):
    buyer_expr = "if(id % 3 = 0, 500, pmod(hash(id), 1000)) AS buyer"
    df = spark.range(120_000).selectExpr("'x' AS p", buyer_expr, "md5(string(id)) AS k")
    layout = Layout(("p",), ("buyer", "k"))
    Table(spark, str(tmp_path / "table"), layout).replace(df, ranged=ranged)
    paths = tmp_path.rglob("*.parquet")
    buyers_per_file = sorted(
        pq.ParquetFile(path).read(["buyer"])["buyer"].to_pylist() for path in paths
    )
    assert sum(map(len, buyers_per_file)) == 120_000
    assert all(buyers == sorted(buyers) for buyers in buyers_per_file)
    if ranged:
        assert all(low[-1] <= high[0] for low, high in pairwise(buyers_per_file))
        assert max(map(len, buyers_per_file)) < 120_000 / 5
