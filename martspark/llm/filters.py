"""Semi and anti joins that filter wide rows by keys computed by an upstream operator.

Spark only learns the size of the key set after it has started shuffling the texts, so the keys are
materialized and counted first. A small key set is broadcast to avoid shuffling the texts; a large
one uses a shuffle join in which skewed keys can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.operators.joins import lookup_join
from martspark.runtime import materialize

# Each key is one or two numbers, so a hash table with this many keys takes about 60 MB.
BROADCAST_KEYS = 500_000


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys``, which must contain only the join key column."""
    return _filter_by_keys(rows, keys, "left_anti")


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``. Duplicate keys do not duplicate rows."""
    return _filter_by_keys(rows, keys, "left_semi")


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    (join_key,), stored_keys = keys.columns, materialize(keys)
    can_broadcast = stored_keys.count() <= BROADCAST_KEYS
    return lookup_join(
        rows, F.broadcast(stored_keys) if can_broadcast else stored_keys, join_key, how
    )
