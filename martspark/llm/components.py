"""Connected components, inside one task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.operators.joins import lookup_join
from martspark.runtime import materialize


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add links to ``roots``, which holds the smallest position that each position reaches."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((higher := roots[roots]) != roots).any():
            roots[:] = higher


def roots_to_star_edges(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """A row of those ascending ``nodes`` that are not their own root, and a row of their roots."""
    return np.stack([nodes, nodes[roots]])[:, nodes[roots] < nodes]


def contract_edges(links: np.ndarray) -> np.ndarray:
    """Two rows of linked nodes as one link for each node, to the smallest that it reaches."""
    nodes, places = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    union_edges(roots, *places.reshape(links.shape))
    return roots_to_star_edges(nodes, roots)


def find_connected_components(links: DataFrame) -> DataFrame:
    """Turn links from a ``node`` to a smaller ``parent`` into one link per node, to its smallest.

    This alternates the large-star and small-star steps of Kiveris et al. (2014), which keep the
    components and never add links, until only stars are left. The passes grow at most with the
    square of the logarithm of a component's size. No step gathers the neighbours of a node in one
    task, and each pass ends in a checkpoint.
    """
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)).distinct())
    return links


def _with_min_parent(links: DataFrame, of: str) -> DataFrame:
    least = links.groupBy(F.col("node").alias(of)).agg(F.min("parent").alias("least"))
    return lookup_join(links, least, of, "left")


def _large_star(links: DataFrame) -> DataFrame:
    """Each link skips to the least parent of its parent."""
    skipped = _with_min_parent(links, "parent")
    return skipped.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """A node keeps its least parent, and its other parents are linked to that one."""
    joined = _with_min_parent(links, "node")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node that has a parent is in no other link."""
    ends = links.selectExpr("stack(2, node, true, parent, false) AS (id, is_child)")
    tangled = ends.groupBy("id").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    )
    return tangled.filter("tangled").count() == 0
