"""Test BK-trees, connected components and the near-duplicate clustering built on them."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from martspark.llm import simhash
from martspark.llm.bk_tree import BKForest, build_trees
from martspark.llm.components import contract_edges, find_connected_components
from tests.llm import brute_force, corpus
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize("radius", [0, 4])
def test_forest_finds_exact_neighbors_within_each_tree(radius):
    rng = random.Random(1)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = [rng.choice(centers) ^ rng.getrandbits(9) << 55 for _ in range(300)]
    members = np.array(fingerprints, np.uint64)
    offsets = np.array([0, 120, 121, 300])
    tree_ids = np.repeat([0, 1, 2], np.diff(offsets))
    forest = BKForest(members, offsets, build_trees(members, offsets))
    actual = [
        pair
        for batch in forest.within(radius, members, tree_ids)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for i in range(300)
        for j in range(300)
        if tree_ids[i] == tree_ids[j]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 64])
def test_forest_finds_members_at_max_distance_from_root(radius):
    fingerprints = [0, 2**64 - 2, 2**64 - 1, 2**63 - 1, 0, 2**64 - 1, 1]
    members = np.array(fingerprints, np.uint64)
    offsets = np.array([0, len(fingerprints)])
    forest = BKForest(members, offsets, build_trees(members, offsets))
    batches = forest.within(radius, members, np.zeros(len(fingerprints), int))
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, j in product(range(len(fingerprints)), repeat=2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**11])
def test_similar_fingerprints_share_a_shard_at_any_scale(n_fingerprints):
    masks = simhash._build_shard_masks(4, n_fingerprints)
    for bits in combinations(range(48, 64), 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_edge_contraction_leaves_one_edge_per_node():
    edges = np.array([[9, 7, 7, 9, 50, 5], [7, -3, -3, 5, 40, 5]])
    assert contract_edges(edges).tolist() == [[5, 7, 9, 50], [-3, -3, -3, 40]]
    assert contract_edges(edges[:, :0]).shape == (2, 0)


def test_long_chain_forms_single_component(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (51, 50),
        (51, 50),
    ]
    result = find_connected_components(
        create_df(spark, "node long, parent long", *edges)
    )
    assert_rows_equal(result, *((node, 0) for node in range(1, 40)), (51, 50))


@pytest.mark.parametrize("broadcast_members", [0, 10_000])
def test_splitting_skewed_shard_preserves_clusters(
    spark, monkeypatch, broadcast_members
):
    monkeypatch.setattr(simhash, "BROADCAST_MEMBERS", broadcast_members)
    rng = random.Random(2)
    text = corpus.generate_prose(rng, 150)
    docs = list(
        enumerate(f"{text} {corpus.generate_prose(rng, 9)}" for _ in range(120))
    )
    expected = [
        (doc_id, component) for doc_id, _, component in brute_force.simhash_dedup(docs)
    ]
    assert 1 < len({component for _, component in expected}) < 100

    docs_df = corpus.create_documents_df(spark, [*docs, docs[5], (None, text)])
    clusters_df = simhash.cluster_near_duplicates(docs_df, tree_size=8)
    assert_rows_equal(
        clusters_df.select("doc_id", "component_id"),
        *expected,
        expected[5],
        (None, None),
    )


def generate_fingerprints(seed, size, n_varying_bits):
    """Generate distinct signed fingerprints that vary in ``n_varying_bits`` bits, including the sign."""
    rng = random.Random(seed)
    center, bit_masks = rng.getrandbits(63), [
        -(2**63),
        *(1 << bit for bit in range(3, 63, 5)),
    ]
    bit_masks += [1 << bit for bit in range(1, 63, 5)]
    flip_masks = (
        sum(bit for bit in bit_masks[:n_varying_bits] if rng.random() < 0.4)
        for _ in range(size)
    )
    return list({center ^ mask for mask in flip_masks})


def build_searches(spark, fingerprints, radius, tree_size):
    nodes_df = create_df(spark, "node long, fingerprint long", *enumerate(fingerprints))
    return simhash._plan_tree_searches(
        simhash._build_cell_trees(nodes_df, radius, tree_size), radius
    )


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_neighbor_cell_searches_find_exactly_the_pairs_within_radius(spark, radius):
    def is_within_radius(left, right, radius):
        return ((left ^ right) % 2**64).bit_count() <= radius

    fingerprints = generate_fingerprints(1, 500, 20)
    actual = {
        (min(probe_node, node), max(probe_node, node))
        for search in build_searches(spark, fingerprints, radius, tree_size=8).collect()
        for probe_node, probe in zip(search.probe_nodes, search.probes)
        for node, member in zip(search.nodes, search.fingerprints)
        if node != probe_node and is_within_radius(probe, member, search.radius)
    }
    pairs = combinations(range(len(fingerprints)), 2)
    assert actual == {
        (i, j)
        for i, j in pairs
        if is_within_radius(fingerprints[i], fingerprints[j], radius)
    }


def test_probes_per_fingerprint_grow_sublinearly_with_cluster_size(spark):
    def count_probes_per_fingerprint(size):
        fingerprints = generate_fingerprints(2, size, 25)
        searches_df = build_searches(spark, fingerprints, radius=4, tree_size=2)
        return searches_df.selectExpr("sum(size(probes))").first()[0] / len(
            fingerprints
        )

    assert count_probes_per_fingerprint(2**14) < 5 * count_probes_per_fingerprint(2**10)


def test_neighbor_cell_lookup_avoids_full_shard_scan(spark):
    cells = [0, 2**35 + 1, 2**35 + 7]
    trees = [(cell, 2**36, 0, [node], [0], [0]) for node, cell in enumerate(cells)]
    searches_df = simhash._plan_tree_searches(
        spark.createDataFrame(trees, simhash._TREES_SCHEMA), radius=2
    )
    cross_cell_df = searches_df.filter("probe_nodes != nodes")
    assert_rows_equal(
        cross_cell_df.selectExpr("probe_nodes[0]", "nodes[0]", "radius"),
        (0, 1, 0),
        (1, 2, 0),
    )
