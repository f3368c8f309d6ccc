"""Test helpers for building small DataFrames, comparing results and injecting job failures."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pytest

from martspark.sources.tables import Table


def create_df(spark, schema, *rows):
    """Create a DataFrame from literal rows."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pd.DataFrame(rows, dtype=object), schema)


def collect_multiset(df, *exprs):
    """Collect a DataFrame as a multiset of tuples, selecting ``exprs`` first if given."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    return Counter(_normalize_value(row) for row in selected_df.collect())


def assert_rows_equal(df, *expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert collect_multiset(df) == Counter(map(_normalize_value, expected))


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each Parquet file in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(df, connection, statement):
    """Assert that the DataFrame has the same columns and rows as the result of a DuckDB query."""
    result = connection.sql(statement)
    assert sorted(df.columns) == sorted(result.columns)
    expected_rows = result.project(
        ", ".join(f'"{name}"' for name in df.columns)
    ).fetchall()
    actual = collect_multiset(df)
    expected = Counter(map(_normalize_value, expected_rows))
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


@contextmanager
def stop_before_publishing(table):
    """Inject and expect a failure after new data for ``table`` is written but before it is published."""
    original_switch = Table._switch

    def switch_or_fail(self, *args):
        if self.path == table.path:
            raise RuntimeError("stopped by the test")
        original_switch(self, *args)

    with (
        patch.object(Table, "_switch", switch_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def list_data_files(table):
    """Return the paths of a table's data files, relative to the table root."""
    return {
        path.relative_to(table.path) for path in Path(table.path).rglob("*.parquet")
    }


@contextmanager
def written_folders(table):
    """Yield a set that is filled on exit with the partition directories that gained or lost files."""
    files_before = list_data_files(table)
    changed_partitions = set()
    yield changed_partitions
    changed_partitions.update(
        str(path.parent) for path in files_before ^ list_data_files(table)
    )


def collect_scan_metrics(df):
    """Execute a single-table query and return the number of files and rows its scan read."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return metrics.apply("numFiles").value(), metrics.apply("numOutputRows").value()


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def _normalize_value(value):
    if isinstance(value, (tuple, list)):
        return tuple(map(_normalize_value, value))
    return round(value, 6) if isinstance(value, float) else value
