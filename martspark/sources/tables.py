"""Tables stored as plain partitioned Parquet directories, which any reader can open by path.

Spark cannot overwrite a directory it is reading, and an interrupted overwrite leaves a partial
table. Writes are therefore staged in ``<table>.work`` and committed by renaming directories. A
failure before the commit leaves the table unchanged; an interrupted commit completes on next use.

Nothing is deleted: replaced files stay in ``<table>.work``. Each table supports a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martspark.functions.text import quoted, format_sql_list
from martspark.operators.packing import rebalance
from martspark.runtime import PARQUET_CODEC, repartition_by_input_size
from martspark.sources.folders import Folder

FOLDER_COLUMN = "_folder"
BATCH_NUMBER_COLUMN = "_batch_number"
Marks = Mapping[str, int | str]

_STATE_FILE = "_state.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_FILE_PREDICATE = f"_metadata.file_size < {128 * 1024}"

# Amounts have too many distinct values for dictionary encoding, and hashes do not compress.
_PARQUET_WRITE_OPTIONS = {
    "parquet.dictionary.page.size": 16 * 1024,
    "parquet.compression.codec.zstd.level": 1,
}


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    Attributes:
        partition_by: partition columns, which must hold dates, numbers or simple strings.
        cluster_by: columns by which each file is sorted, so that filters on them can skip most of
            the data using Parquet min/max statistics.
        numbered: whether each row stores the ``_batch_number`` of the write that added it.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    numbered: bool = False


@dataclass(frozen=True)
class TableState:
    """The table metadata a job needs to resume. Version 0 means the table does not exist.

    Attributes:
        version: the sequence number of the last write that changed rows.
        generation: the version of the last full overwrite.
        fields: the schema fields, in Spark's JSON format.
        marks: writer-defined progress markers recording which inputs the table reflects.
    """

    version: int = 0
    generation: int = 0
    fields: list[dict] = field(default_factory=list)
    marks: dict[str, int | str] = field(default_factory=dict)


class Table:
    """A versioned Parquet table.

    Args:
        before_commit: called with the batch number and affected partition folders before an
            incremental update is committed.
        read_only: raise instead of completing a pending commit, which a running load may own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        before_commit: Callable[[int, list[str]], None] | None = None,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.derived: Mapping[str, Column] = {}
        self._likely: Mapping[str, Column] = {}
        self._announce = before_commit
        self._read_only = read_only
        parent, _, self._name = self.path.rpartition("/")
        self._area = Folder(spark, parent or ".")
        self._pending = f"{self._name}.work/pending"
        self._lock = RLock()
        self._scan = lru_cache(maxsize=1)(self._list_files)

    @property
    def state(self) -> TableState:
        """The current state, after completing any pending commit."""
        with self._lock:
            self._finish_switch()
            if not self._area.exists(f"{self._name}/{_STATE_FILE}"):
                return TableState()
            return TableState(
                **json.loads(self._area.read_text(f"{self._name}/{_STATE_FILE}"))
            )

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return self.state.version > 0

    @property
    def columns(self) -> list[str]:
        """The column names, or an empty list if the table does not exist."""
        return [column["name"] for column in self.state.fields]

    def reflects(self, marks: Marks) -> bool:
        """Return whether the table exists and its stored markers include all of ``marks``."""
        state = self.state
        return state.version > 0 and marks.items() <= state.marks.items()

    def read(
        self, partitions: Collection[str] | None = None, locate: bool = False
    ) -> DataFrame:
        """Read the table, or only the given partition folders. Valid until the next write.

        ``locate`` adds each row's partition folder as ``_folder``.
        """
        state = self.state
        if not state.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        with self._lock:
            df = self._scan(state.version, json.dumps(state.fields))
        segment_exprs = "".join(
            f", '{name}=' || coalesce(string({name}), '{_NULL_PARTITION}')"
            for name in self.layout.partition_by
        )
        folder_expr = f"concat_ws('/'{segment_exprs})"
        if partitions is not None:
            df = df.filter(
                f"{folder_expr} IN ({format_sql_list(partitions)})"
                if partitions
                else "false"
            )
        return df.selectExpr("*", f"{folder_expr} AS {FOLDER_COLUMN}") if locate else df

    def since(self, version: int) -> DataFrame:
        """Return the rows added after ``version``. Requires a ``numbered`` layout."""
        return self.read().filter(f"{BATCH_NUMBER_COLUMN} > {version}")

    def deriving(
        self,
        columns: Mapping[str, Column],
        predicted_hashes: Mapping[str, Column] | None = None,
    ) -> Table:
        """Return a handle to this table that computes the derived ``columns``, in order, on write.

        They are computed last, so they add no data to any earlier shuffle or sort.
        ``predicted_hashes`` maps a hash column to the non-null value it has in most rows. The
        column is XORed with it for the partition shuffle, which then carries only differing bits.
        """
        table = copy(self)
        table.derived, table._likely = columns, predicted_hashes or {}
        return table

    def replace(
        self, rows: DataFrame, marks: Marks | None = None, ranged: bool = False
    ) -> Table:
        """Overwrite the table with ``rows`` and replace its markers with ``marks``.

        With ``ranged``, files are range-partitioned on the cluster columns. Filters can then skip
        whole files, but Spark has to sample the rows before it can write them.
        """
        version = self.state.version + 1
        staging_dir, fields = self._stage(rows, version, ranged)
        self._switch(
            staging_dir,
            TableState(version, version, fields, dict(marks or {})),
            [""],
            [""],
        )
        return self

    def append(self, rows: DataFrame, marks: Marks | None = None) -> None:
        """Append ``rows``, adding any new columns to the table schema."""
        self.swap((), rows, marks)

    def swap(
        self,
        stale_partitions: Collection[str],
        rows: DataFrame,
        marks: Marks | None = None,
        keep: Column | None = None,
    ) -> None:
        """Append ``rows`` and remove the existing data in ``stale_partitions`` in a single commit.

        Existing rows that match ``keep`` are retained. They are already partitioned, so they are
        copied without a shuffle, except for those in small files, which are compacted with ``rows``.

        A write that changes no rows keeps the version, so that downstream stages can be skipped.
        """
        old_state = self.state
        if not old_state.version:
            self.replace(rows, marks)
            return
        copied = None
        if keep is not None:
            retained_df = self.read(stale_partitions).filter(keep)
            rows = rows.unionByName(
                retained_df.filter(_SMALL_FILE_PREDICATE), allowMissingColumns=True
            )
            copied = retained_df.filter(f"NOT {_SMALL_FILE_PREDICATE}")
        staging_dir, fields = self._stage(
            rows, old_state.version + 1, ranged=False, copied=copied
        )
        written_partitions = self._folders_with_rows(f"{staging_dir}/new", rows.schema)
        affected_partitions = sorted({*stale_partitions, *written_partitions})
        existing_columns = {column["name"] for column in old_state.fields}
        new_state = replace(
            old_state,
            version=old_state.version + bool(affected_partitions),
            fields=old_state.fields
            + [column for column in fields if column["name"] not in existing_columns],
            marks={**old_state.marks, **(marks or {})},
        )
        if affected_partitions and self._announce:
            self._announce(new_state.version, affected_partitions)
        if new_state != old_state:
            self._switch(
                staging_dir, new_state, sorted(stale_partitions), written_partitions
            )

    def set_marks(self, marks: Marks) -> None:
        """Replace the markers without changing any rows. Clearing them forces a full rebuild."""
        old_state = self.state
        if old_state.version and marks != old_state.marks:
            self._switch(
                self._work_folder(), replace(old_state, marks=dict(marks)), [], []
            )

    def _list_files(self, version: int, fields_json: str) -> DataFrame:
        schema = StructType.fromJson({"fields": json.loads(fields_json)})
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.selectExpr(*map(quoted, schema.names))

    def _work_folder(self) -> str:
        return f"{self._name}.work/{uuid.uuid4().hex[:16]}"

    def _stage(
        self,
        rows: DataFrame,
        version: int,
        ranged: bool,
        copied: DataFrame | None = None,
    ) -> tuple[str, list[dict]]:
        partition_by = self.layout.partition_by
        cluster_by = [name for name in self.layout.cluster_by if name in rows.columns]
        if self.layout.numbered:
            existing_batch_expr = (
                BATCH_NUMBER_COLUMN if BATCH_NUMBER_COLUMN in rows.columns else "NULL"
            )
            rows = rows.withColumn(
                BATCH_NUMBER_COLUMN,
                F.expr(f"coalesce({existing_batch_expr}, {version})"),
            )
        if ranged:
            rows = repartition_by_input_size(rows, *partition_by, *cluster_by)
        elif partition_by:
            xor_columns = {
                name: F.col(name).bitwiseXOR(value)
                for name, value in self._likely.items()
            }
            rows = rebalance(
                rows.withColumns(xor_columns), partition_by, apart=self.derived
            )
            rows = rows.withColumns(xor_columns)
        if copied is not None:
            rows = rows.unionByName(copied, allowMissingColumns=True)
        if cluster_by:
            rows = rows.sortWithinPartitions(*partition_by, *cluster_by)
        for name, value in self.derived.items():
            rows = rows.withColumn(name, value)
        staging_dir = self._work_folder()
        writer = rows.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(*partition_by)
        writer.parquet(
            f"{self._area.path}/{staging_dir}/new", compression=PARQUET_CODEC
        )
        return staging_dir, rows.schema.jsonValue()["fields"]

    def _folders_with_rows(self, staged_path: str, schema: StructType) -> list[str]:
        if not self.layout.partition_by:
            staged_df = self.spark.read.schema(schema).parquet(
                f"{self._area.path}/{staged_path}"
            )
            return [""] if staged_df.count() else []
        return self._area.matching(
            staged_path, [f"{name}=*" for name in self.layout.partition_by]
        )

    def _switch(
        self,
        staging_dir: str,
        state: TableState,
        stale_partitions: list[str],
        written_partitions: list[str],
    ) -> None:
        """Commit a staged write. Renaming ``staging_dir`` to ``pending`` is the commit point."""
        self._area.write_bytes(
            f"{staging_dir}/{_STATE_FILE}", json.dumps(asdict(state)).encode()
        )
        removed_partitions = [
            partition
            for partition in stale_partitions
            if self._area.exists(f"{self._name}/{partition}")
        ]
        manifest = {
            "work": staging_dir,
            "leaving": removed_partitions,
            "entering": written_partitions,
        }
        self._area.write_bytes(
            f"{staging_dir}/plan.json", json.dumps(manifest).encode()
        )
        with self._lock:
            self._area.move(staging_dir, self._pending)
            self._finish_switch()

    def _finish_switch(self) -> None:
        """Complete any pending commit. Finished moves are skipped, so this is safe to retry."""
        parent_dir = self._area
        pending_dir = self._pending
        if not parent_dir.exists(pending_dir):
            return
        if self._read_only:
            raise RuntimeError(
                f"{self.path} is being written, or its load must be started again"
            )
        manifest = json.loads(parent_dir.read_text(f"{pending_dir}/plan.json"))
        for partition in manifest["leaving"]:
            if not parent_dir.exists(f"{pending_dir}/old/{partition}"):
                parent_dir.move(
                    f"{self._name}/{partition}", f"{pending_dir}/old/{partition}"
                )
        for partition in manifest["entering"]:
            parent_dir.merge(
                f"{pending_dir}/new/{partition}", f"{self._name}/{partition}"
            )
        if parent_dir.exists(f"{pending_dir}/{_STATE_FILE}"):
            if parent_dir.exists(f"{self._name}/{_STATE_FILE}"):
                parent_dir.move(
                    f"{self._name}/{_STATE_FILE}", f"{pending_dir}/old{_STATE_FILE}"
                )
            parent_dir.move(
                f"{pending_dir}/{_STATE_FILE}", f"{self._name}/{_STATE_FILE}"
            )
        parent_dir.move(pending_dir, manifest["work"])


def collect_partition_folders(df: DataFrame) -> list[str]:
    """Collect the distinct ``_folder`` values. The result is bounded by the partition count."""
    folders_df = (
        df.select(FOLDER_COLUMN).filter(f"{FOLDER_COLUMN} IS NOT NULL").distinct()
    )
    return sorted(row[0] for row in folders_df.collect())
