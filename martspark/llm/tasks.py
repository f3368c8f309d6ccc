"""Helpers for running Arrow functions in Spark tasks on size-bounded batches."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martspark.llm.arrays import sizes_to_offsets, find_run_starts
from martspark.runtime import new_scratch_path
from martspark.sources.folders import Folder

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, Any]
Model = TypeVar("Model")

# Estimated per-row overhead, so that empty texts still count towards the slice size.
_ROW_BYTES = 16

_contexts_with_library: WeakSet = WeakSet()
_model_cache: dict[tuple[Callable, str], Any] = {}


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def select_id_and_text_bytes(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text`` to avoid name collisions with other columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function returning columns. The caller must bound group sizes."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    groups = df.groupBy(key)
    return groups.applyInArrow(
        lambda group: pa.table(func(group), schema=arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``."""
    arrow_schema = _prepare_arrow_task(left.sparkSession, schema)
    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(
        lambda a, b: pa.table(func(a, b), schema=arrow_schema), schema
    )


def load_cached_model(loader: Callable[[str], Model], path: str) -> Model:
    """Return ``loader(path)``, cached per worker until a task requests a different model."""
    if (loader, path) not in _model_cache:
        _model_cache.clear()
        gc.collect()
        _release_memory()
        _model_cache[loader, path] = loader(path)
    return _model_cache[loader, path]


def rows_to_columns(rows: list[tuple], *names: str) -> Columns:
    """Transpose row tuples into a dict of columns."""
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def slice_batches(
    batches: Batches, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with roughly ``target_bytes`` of ``column`` data each."""
    for batch in batches:
        slice_starts = find_run_starts(
            sizes_to_offsets(_weights(batch, column))[:-1] // target_bytes
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch[start:stop]


def slice_batches_by_key(
    batches: Batches, key: str, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``slice_batches``, but keep equal keys in one slice. Input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = find_run_starts(rows[key].to_numpy())
        byte_offsets = sizes_to_offsets(_weights(rows, column))[group_starts]
        slice_starts = group_starts[find_run_starts(byte_offsets // target_bytes)]
        for start, stop in pairwise(slice_starts):
            yield rows[start:stop]
        pending = [rows[start:] for start in slice_starts[-1:]]
    yield from pending


def _weights(batch: pa.RecordBatch, column: str) -> np.ndarray:
    if pa.types.is_list(batch[column].type):
        return 8 * batch[column].value_lengths().to_numpy() + _ROW_BYTES
    return pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES


def _release_memory() -> None:
    """Release unused memory, since reused workers would keep both pools at their peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_arrow_task(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    _distribute_library(spark)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package's source to the executors so it does not need to be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark))
    folder.write_bytes(f"{package_dir.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{package_dir.name}.zip")
    _contexts_with_library.add(spark.sparkContext)
