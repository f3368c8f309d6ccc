"""Near-duplicate clustering with SimHash fingerprints and BK-trees.

When fingerprints are split into blocks of bits, any two within Hamming distance r differ in at most
r blocks. Partitioning the distinct fingerprints by each combination of matching blocks therefore
produces *shards* such that every near-duplicate pair shares at least one. Each shard is searched
with its own BK-tree.

A shard too large for one tree, such as one around a heavily duplicated text, is subdivided into
*cells* by its most balanced bits. Cells that differ in d of those bits are compared with radius
r - d on the remaining bits, or skipped if d exceeds r, so the number of cells probed per
fingerprint is polylogarithmic in the shard size. The trees of these skewed shards are broadcast to
the tasks holding neighbouring cells; all other trees are searched where they were built. Each
search emits a spanning forest of its matches instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from martspark.llm import tasks
from martspark.llm.bk_tree import BKForest, build_trees
from martspark.llm.components import (
    contract_edges,
    find_connected_components,
    roots_to_star_edges,
    union_edges,
)
from martspark.llm.filters import anti_join_keys, semi_join_keys
from martspark.operators.dedup import deduplicate_by_rank
from martspark.operators.joins import lookup_join
from martspark.runtime import materialize

# Broadcast trees with up to this many members in total (20 bytes each); otherwise shuffle join.
BROADCAST_MEMBERS = 1_000_000

_SEED = 42
_SEARCH_BYTES = 2**19
_MAX_BUFFERED_EDGES = 2**20
_TASKS_PER_CORE = 4
_TREES_SCHEMA = """cell long, n_cells long, part long, nodes array<long>, fingerprints array<long>,
            parents array<int>"""
# Blocks are added until the expected shard size for unrelated fingerprints falls below this.
_EXPECTED_SHARD_SIZE = 256
# Cell sizes are skewed, so target an average size that is only a fraction of a tree's capacity.
_CELLS_PER_TREE = 8


def fingerprint(text: bytes, shingle: int) -> int:
    """Return the signed 64-bit SimHash: a bitwise majority vote over XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle``
    words is hashed as a single shingle, and a text with no words returns 0.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    spans = zip(
        [0, *(spaces + 1).tolist()], [*spaces[shingle - 1 :].tolist(), len(normalized)]
    )
    hashes = b"".join(
        [xxh64_digest(normalized[start:stop], _SEED) for start, stop in spans]
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def cluster_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, tree_size: int = 2048
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's lowest id).

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``tree_size`` bounds
    the work per tree and does not affect the result.

    Null and empty texts have fingerprint 0 and are clustered like any other; long texts are hashed
    in full. Rows with the same id count as one document and share a cluster. Rows with a null id
    belong to no cluster and add no edges. Other columns are ignored, and empty input returns no
    rows.
    """
    texts = tasks.select_id_and_text_bytes(docs)
    schema = "doc_id long, fingerprint long"
    fingerprints = materialize(
        tasks.map_batches(texts, partial(_fingerprints, shingle), schema)
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
    )
    searches = _plan_tree_searches(_build_cell_trees(nodes, radius, tree_size), radius)
    edges = tasks.map_batches(searches, _find_edges, "node long, parent long")
    clusters = lookup_join(nodes, find_connected_components(edges), "node", "left")
    return lookup_join(fingerprints, clusters, "fingerprint", "left").selectExpr(
        "doc_id",
        "fingerprint",
        "nvl2(doc_id, coalesce(parent, node), NULL) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one unmodified row per cluster, with the lowest id. Rows with a null id are dropped."""
    clusters = cluster_near_duplicates(docs, shingle, radius)
    id_counts = clusters.groupBy(
        "doc_id", F.expr("doc_id = component_id AS stays")
    ).count()
    duplicate_ids = materialize(id_counts.filter("NOT stays OR count > 1"))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    ).dropna()
    unique_rows = anti_join_keys(rows, duplicate_ids.select("doc_id"))
    tied_rows = semi_join_keys(rows, duplicate_ids.filter("stays").select("doc_id"))
    return unique_rows.union(
        deduplicate_by_rank(tied_rows, ["doc_id"], ["row.text"])
    ).select("row.*")


def _fingerprints(shingle: int, batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for batch in batches:
        fingerprints = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
        yield {"doc_id": batch["doc_id"], "fingerprint": fingerprints}


def _build_shard_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Build signed bitmasks such that fingerprints within ``radius`` match under at least one."""
    min_mask_bits = log2(max(n_fingerprints / _EXPECTED_SHARD_SIZE, 1))
    n_blocks = radius + 1
    while 64 * (n_blocks - radius) / n_blocks < min_mask_bits:
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_cell_trees(nodes: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Build a BK-tree per cell. Oversized cells are hash-partitioned into one tree per ``part``."""
    cell_nodes = _assign_cells(
        nodes, _build_shard_masks(radius, nodes.count()), tree_size
    )
    n_parts = F.ceil(F.count("*") / tree_size).alias("parts")
    part_counts = cell_nodes.filter("n_cells > 1").groupBy("cell").agg(n_parts)
    part = F.expr("pmod(xxhash64(fingerprint), coalesce(parts, 1)) AS part")
    members = (
        lookup_join(
            cell_nodes, materialize(part_counts.filter("parts > 1")), "cell", "left"
        )
        .groupBy("cell", "n_cells", part)
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
        .filter("n_cells > 1 OR size(members) > 1")
        .selectExpr(
            "* EXCEPT (members)",
            "members.node nodes",
            "members.fingerprint fingerprints",
        )
    )
    return materialize(tasks.map_batches(members, _build_tree_batches, _TREES_SCHEMA))


def _assign_cells(nodes: DataFrame, masks: list[int], tree_size: int) -> DataFrame:
    """Replicate each node once per mask and assign it to one of its shard's ``n_cells`` cells.

    The bits that select the cell are cleared from ``fingerprint`` and XORed into the low bits of
    the shard hash, so the Hamming distance between two cell ids in a shard equals the distance
    between their cleared bits.
    """
    shard_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    sharded = nodes.withColumn("shard", F.explode(F.array(*shard_keys)))
    skewed_shards = sharded.groupBy("shard").count().filter(F.col("count") > tree_size)
    bit_biases = [
        f"struct(abs(avg(getbit(fingerprint, {n})) - 0.5) tilt, {n} bit)"
        for n in range(64)
    ]
    bits_by_bias = f"sort_array(array({', '.join(bit_biases)})).bit"
    cell_size = min(max(tree_size // _CELLS_PER_TREE, 2), tree_size)
    split_bits = F.expr(
        f"slice({bits_by_bias}, 1, int(ceil(log2(count(*) / {cell_size})))) AS bits"
    )
    splits = materialize(
        lookup_join(sharded, skewed_shards, "shard", "left_semi")
        .groupBy("shard")
        .agg(split_bits)
    )

    cell_index = (
        "aggregate(bits, 0L, (taken, bit) -> 2 * taken + getbit(fingerprint, bit))"
    )
    masked_fingerprint = (
        "aggregate(bits, fingerprint, (rest, bit) -> rest & ~shiftleft(1L, bit))"
    )
    return lookup_join(sharded, splits, "shard", "left").selectExpr(
        "node",
        f"coalesce({masked_fingerprint}, fingerprint) AS fingerprint",
        f"shard ^ coalesce({cell_index}, 0L) AS cell",
        "coalesce(shiftleft(1L, array_size(bits)), 1L) AS n_cells",
    )


def _build_tree_batches(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for cells in tasks.slice_batches(batches, "nodes", _SEARCH_BYTES):
        fingerprints, offsets = _flatten_fingerprints(cells["fingerprints"])
        parents = pa.ListArray.from_arrays(
            offsets, build_trees(fingerprints, offsets).astype(np.int32)
        )
        yield {**dict(zip(cells.column_names, cells.columns)), "parents": parents}


def _plan_tree_searches(trees: DataFrame, radius: int) -> DataFrame:
    """Pair each tree with probes from its own members and from each preceding neighbour tree.

    Each search's ``radius`` is reduced by the Hamming distance between the two cells.
    """
    probe_columns = "nodes AS probe_nodes", "fingerprints AS probes"
    skewed_trees = trees.filter("n_cells > 1")
    n_trees, n_members = skewed_trees.agg(F.count("*"), F.sum(F.size("nodes"))).first()
    # Trees are small but expensive to search, so partition by tree count rather than data size.
    n_tasks = min(
        n_trees + 1,
        _TASKS_PER_CORE * trees.sparkSession.sparkContext.defaultParallelism,
    )
    probes = (
        skewed_trees.repartition(n_tasks, "cell", "part")
        .withColumn("flip", F.explode(_bit_flip_masks(radius)))
        .filter("cell <= cell ^ flip")
        .selectExpr(
            "struct(cell, part) AS home",
            "cell ^ flip AS cell",
            f"{radius} - bit_count(flip) AS radius",
            *probe_columns,
        )
    )
    can_broadcast = (n_members or 0) <= BROADCAST_MEMBERS
    joined = probes.join(
        F.broadcast(skewed_trees) if can_broadcast else skewed_trees, "cell"
    )
    cross_tree_searches = joined.filter("home < struct(cell, part)").drop("home")
    return trees.selectExpr("*", f"{radius} AS radius", *probe_columns).unionByName(
        cross_tree_searches
    )


def _bit_flip_masks(radius: int) -> Column:
    """Generate the masks below ``n_cells`` with at most ``radius`` bits set, without a full scan."""
    return F.expr(f"""aggregate(
            sequence(0, bit_count(n_cells - 1) - 1),
            array(0L),
            (flips, bit) -> flips || transform(
                filter(flips, flip -> bit_count(flip) < {radius}),
                flip -> flip | shiftleft(1L, bit)))""")


def _find_edges(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    """Run a task's searches and yield their edges, contracted because many are redundant."""
    buffer, n_buffered = [], 0
    for searches in tasks.slice_batches(batches, "probes", _SEARCH_BYTES):
        buffer.append(_search(searches))
        n_buffered += buffer[-1].shape[1]
        if n_buffered > _MAX_BUFFERED_EDGES:
            yield dict(zip(("node", "parent"), contract_edges(np.hstack(buffer))))
            buffer, n_buffered = [], 0
    if buffer:
        yield dict(zip(("node", "parent"), contract_edges(np.hstack(buffer))))


def _search(searches: pa.RecordBatch) -> np.ndarray:
    """Return a spanning forest of the matching pairs as a two-row array of nodes and parents."""
    parents = searches["parents"].flatten().to_numpy()
    forest = BKForest(*_flatten_fingerprints(searches["fingerprints"]), parents)
    node_arrays = [
        searches[name].flatten().to_numpy() for name in ("nodes", "probe_nodes")
    ]
    nodes, node_indices = np.unique(np.concatenate(node_arrays), return_inverse=True)
    member_to_node, probe_to_node = np.split(node_indices, [len(parents)])

    roots = np.arange(len(nodes))
    tree_ids = searches["probes"].value_parent_indices().to_numpy()
    radii = searches["radius"].to_numpy()[tree_ids]
    for probes, members in forest.within(
        radii, _flatten_fingerprints(searches["probes"])[0], tree_ids
    ):
        union_edges(roots, probe_to_node[probes], member_to_node[members])
    return roots_to_star_edges(nodes, roots)


def _flatten_fingerprints(fingerprints: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = fingerprints.offsets.to_numpy()
    return fingerprints.flatten().to_numpy().view(np.uint64), offsets - offsets[0]
