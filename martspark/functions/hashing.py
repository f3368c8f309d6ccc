"""Row-level content hashes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from martspark.functions.text import quoted, sql_text


def record_hash(columns: Iterable[str]) -> Column:
    """Return the SHA-256 hex digest of the non-null values joined by ``|``.

    This is the published record hash, but it does not encode which column holds a value, so
    ``(a, null)`` and ``(null, a)`` collide. Use ``content_key`` to distinguish them.
    """
    return record_hash_from_exprs(map(quoted, columns))


def record_hash_from_exprs(exprs: Iterable[str]) -> Column:
    """Compute ``record_hash`` over SQL expressions instead of column names."""
    cast_exprs = ", ".join(f"cast({expr} AS string)" for expr in exprs)
    return F.expr(f"sha2(concat_ws('|', {cast_exprs}), 256)")


def content_key(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the non-null values, each paired with its column name.

    The hash ignores column order and null columns, so existing records keep their keys when
    columns are added to the schema.
    """
    return content_key_from_exprs({name: quoted(name) for name in columns})


def content_key_from_exprs(exprs: Mapping[str, str]) -> Column:
    """Compute ``content_key`` from a mapping of column names to SQL expressions."""
    hash_args = ", ".join(
        f"nvl2({expr}, {sql_text(name)}, NULL), {expr}"
        for name, expr in sorted(exprs.items())
    )
    return F.expr(f"xxhash64({hash_args})")
