import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from stallbook.llm.components import find_connected_components
from stallbook.llm.simhash import drop_near_duplicates, group_near_duplicates
from stallbook.llm.storage import stored
from stallbook.llm.vantage_trees import find_neighbour_pairs, find_spanning_edges
from tests.llm.corpus import (
    connected_components,
    make_documents_df,
    generate_text,
    words_of,
)


def reference_simhash(text):
    words = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    majorities = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return sum(majority << bit for bit, majority in enumerate(majorities))


def generate_points(count):
    """Generate fingerprints: random points, chains a few bits apart, and a third in one cluster."""
    rng = random.Random(count)
    points = [rng.getrandbits(64) for _ in range(count // 4)]
    while len(points) < count:
        origin = points[0] if len(points) % 2 else rng.choice(points)
        points.append(
            origin ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(points, np.uint64).view(np.int64))


def brute_force_near_pairs(points, radius):
    within_radius = (
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= radius
    )
    return set(map(tuple, np.argwhere(np.triu(within_radius, 1)).tolist()))


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_vantage_point_tree_pairs_match_brute_force(radius):
    points = generate_points(4_000)
    actual_pairs = {
        pair
        for half_mask in (2**32 - 1, -(2**32))
        for left, right in find_neighbour_pairs(points, half_mask, radius)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual_pairs == brute_force_near_pairs(points, radius)


def test_spanning_edges_preserve_connectivity_across_shards(spark):
    points = generate_points(1_500)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": points}))

    edges = find_spanning_edges(
        fingerprints_df, radius=3, shard_points=400, store=stored
    ).collect()

    fingerprints = points.tolist()
    expected_pairs = [
        (fingerprints[i], fingerprints[j]) for i, j in brute_force_near_pairs(points, 3)
    ]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, expected_pairs
    )


def test_path_and_star_graphs_contract_to_smallest_node(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (70, 70),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert dict(find_connected_components(edges_df, stored).collect()) == expected


def test_components_match_reference_and_dedup_keeps_one_row_per_component(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "two words",
        "a b c d",
        "a a a a a b",
    ]
    for seed in range(4):
        texts += [
            f"{generate_text(seed, 600)} {generate_text(extra_words, extra_words)}"
            for extra_words in range(0, 24, 2)
        ]
    docs = make_documents_df(spark, [*enumerate(texts), (3, "one")])

    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = connected_components(ids, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    result = group_near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
    assert set(result.collect()) == {
        (n, f"{fingerprints[n]:016x}", components[n]) for n in ids
    }
    retained_ids = [row.doc_id for row in drop_near_duplicates(docs).collect()]
    assert sorted(retained_ids) == sorted(set(components.values()))
