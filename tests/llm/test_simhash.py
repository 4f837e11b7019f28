import random

import numpy as np
import pyarrow as pa
import pytest

from namebridge.llm.simhash import SimHash, fingerprints
from namebridge.llm.vantage import (
    build_tree,
    get_forest_bands,
    build_hamming_edges,
    find_candidate_leaves,
)
from tests.helpers import assert_rows_equal, frame, random_texts, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.plain import fingerprint, connected_components


def find_pairs_within_radius(hashes, radius):
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def test_fingerprints_match_reference():
    texts = EDGE_CASE_TEXTS + random_texts(["A ", "b\n", "É", " "], 200, 30)
    assert fingerprints(pa.array(texts), 4).tolist() == [
        fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("radius, shard_size", [(4, 100), (0, 100), (7, 5000)])
def test_hamming_edges_give_same_components_as_brute_force(spark, radius, shard_size):
    rng, hashes = random.Random(radius), {0, -1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            hashes.add(signed(value))
    hashes |= {
        signed(value ^ sum(1 << bit for bit in rng.sample(range(20), 3)))
        for _ in range(500)
    }
    edges = collect_rows(
        build_hamming_edges(
            frame(spark, zip(hashes), "fingerprint bigint").repartition(3),
            radius,
            shard_size,
        )
    )
    assert connected_components(hashes, edges) == connected_components(
        hashes, find_pairs_within_radius(hashes, radius)
    )
    assert len(edges) <= len(find_pairs_within_radius(hashes, radius)) / 4


def mean_comparisons_per_query(num_points):
    points = np.unique(
        np.random.default_rng(1).integers(0, 2**64, num_points, np.uint64)
    )
    queries = points[:: num_points // 200].copy()
    visits = (
        visit
        for bands in get_forest_bands(4)
        for visit in find_candidate_leaves(build_tree(points, bands, 16), queries)
    )
    return sum(
        (leaf.last - leaf.first) * len(leaf_queries) for leaf, leaf_queries in visits
    ) / len(queries)


def test_triangle_inequality_pruning_keeps_comparisons_sublinear():
    small_tree_cost = mean_comparisons_per_query(20_000)
    large_tree_cost = mean_comparisons_per_query(200_000)
    assert small_tree_cost < 0.025 * 20_000 and large_tree_cost < 3.5 * small_tree_cost


@pytest.mark.parametrize("radius", [1, 2, 3, 4, 5, 9])
@pytest.mark.parametrize("varying", [2**64 - 1, 2**30 - 1])
def test_forest_finds_every_pair_at_max_radius(radius, varying):
    rng = random.Random(radius)
    points = np.unique(
        np.array([rng.getrandbits(64) & varying for _ in range(8000)], np.uint64)
    )
    neighbor_by_query = {
        point ^ sum(1 << bit for bit in rng.sample(range(64), radius)): point
        for point in points.tolist()
    }
    queries = np.array(list(neighbor_by_query), np.uint64)
    matched_queries = set()
    for bands in get_forest_bands(radius):
        for leaf, leaf_queries in find_candidate_leaves(
            build_tree(points, bands, 8), queries
        ):
            leaf_points = set(points[leaf.first : leaf.last].tolist())
            matched_queries.update(
                query
                for query in leaf_queries.tolist()
                if neighbor_by_query[query] in leaf_points
            )
    assert matched_queries == neighbor_by_query.keys()


@pytest.fixture(scope="module")
def rows():
    original = generate_text(800, seed=1)
    near_duplicates = [
        (10 + number, f"{original} {generate_text(number, seed=number)}")
        for number in range(12)
    ]
    return [
        *near_duplicates,
        (5, original.replace("k", "K")),
        (None, original),
        (30, generate_text(800, seed=2)),
        *make_edge_case_rows(),
    ]


def expected_groups(rows):
    hashes = [signed(fingerprint(text)) for _, text in rows]
    groups = connected_components(hashes, find_pairs_within_radius(set(hashes), 4))
    member_ids = [
        [
            doc_id
            for (doc_id, _), other in zip(rows, hashes)
            if other in groups[row_hash] and doc_id
        ]
        for row_hash in hashes
    ]
    return (
        hashes,
        [min(groups[row_hash]) for row_hash in hashes],
        [min(ids, default=None) for ids in member_ids],
    )


def test_assigns_min_doc_id_of_group_to_each_row(spark, rows):
    hashes, _, min_doc_ids = expected_groups(rows)
    assert min_doc_ids[:13] == [5] * 13
    assert_rows_equal(
        SimHash().groups(documents(spark, rows)),
        zip([doc_id for doc_id, _ in rows], hashes, min_doc_ids),
    )


def test_deduplicate_keeps_one_row_per_group(spark, rows):
    docs, (_, roots, min_doc_ids) = documents(spark, rows), expected_groups(rows)
    deduped_df = SimHash().deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id"), zip(dict(zip(roots, min_doc_ids)).values())
    )


def test_empty_input_returns_no_rows(spark):
    assert SimHash().groups(documents(spark, [])).isEmpty()
