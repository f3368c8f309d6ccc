"""SparkSession setup, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Unlike Spark's default codec, zstd halves the size of hex hashes, the largest column in a table.
PARQUET_CODEC = "zstd"

# Approximate shuffle bytes per byte of Parquet input.
_SHUFFLE_EXPANSION_FACTOR = 4

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single load generates several hundred classes, but the codegen cache holds 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` to use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("martspark")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_OPTIONS, **(options or {})}).getOrCreate()
    if _is_local(spark):
        _set_default_conf(
            spark, "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    # Tables are partitioned by day. By default, Spark launches one listing task per partition
    # directory and coalesces writes to hundreds of small partitions into a single task.
    listing_parallelism = max(spark.sparkContext.defaultParallelism, 8)
    _set_default_conf(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        listing_parallelism,
    )
    _set_default_conf(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k"
    )
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="martspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/martspark-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, which uses far less storage than a checkpoint.

    The files are written to the shared directory and are not cleaned up.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` so that Spark plans joins with accurate size statistics.

    A small DataFrame is then broadcast, and the large side of the join is never shuffled. Adaptive
    query execution (AQE) would also switch to a broadcast join, but only after starting the shuffle.
    """
    with cached(rows):
        rows.count()
        yield rows


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()


def repartition_by_input_size(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition ``rows`` by ``columns``, scaling the partition count with input file size.

    AQE coalesces range partitions but never splits them. With a fixed partition count, the data
    sorted by each task would grow with the input until it spills to disk.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_nodes = map(leaves.apply, range(leaves.size()))
    scans = (node for node in leaf_nodes if node.nodeName() == "LogicalRelation")
    shuffle_bytes = _SHUFFLE_EXPANSION_FACTOR * sum(
        int(str(scan.stats().sizeInBytes())) for scan in scans
    )
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    num_partitions = ceil(
        shuffle_bytes
        / spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(advisory_size)
    )
    if (
        num_partitions
        <= spark._jsparkSession.sessionState().conf().numShufflePartitions()
    ):
        return rows.repartitionByRange(*columns)
    return rows.repartitionByRange(num_partitions, *columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish, then raises the first exception, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _set_default_conf(spark: SparkSession, key: str, value: int | str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
