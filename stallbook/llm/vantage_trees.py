"""Exact neighbour search over 64-bit fingerprints using vantage-point trees.

Each node partitions its points by Hamming distance to a vantage point. By the triangle inequality,
neighbours differ in that distance by at most the search radius. The inner branch therefore overlaps
the outer one by a margin of that width, and the two branches never have to be compared.

Points in the margin are replicated at every level, and margins are wide when measured on all 64
bits. To reduce replication, one tree is built for each 32-bit half: neighbours are within half the
radius on at least one of them.

Spark builds the upper levels until each overlapping shard fits in a task, and each task builds the
rest of its subtree locally. Replication adds about 14% more rows per tree level.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from stallbook.llm.storage import Store
from stallbook.llm.workers import ship_package

_ALL_BITS = -1
_HALF_MASKS = (2**32 - 1, -(2**32))
_SAMPLE_POINTS = 1_024
_VANTAGE_TRIALS = 8
_LEAF_POINTS = 384
_BLOCK_COMPARISONS = 2**20

# Maximum fraction of a node's points allowed in one branch. Within a task a split must reduce
# comparisons; across tasks it only has to make progress. Distinct points that cannot be split lie
# within a few bits of each other, which bounds their number.
_MAX_BRANCH_FRACTION = 0.7
_MAX_SHARD_FRACTION = 0.9


class Split(NamedTuple):
    """A node's split rule, based on the Hamming distance to ``vantage`` under the mask ``bits``.

    The outer branch gets distances above ``limit``; the inner gets those up to ``limit + margin``.
    """

    vantage: int
    bits: int
    limit: int
    margin: int


def find_spanning_edges(
    points: DataFrame, radius: int, shard_points: int, store: Store
) -> DataFrame:
    """Return edges that span the connected components of the distinct ``fingerprint`` values.

    Two fingerprints are adjacent if they are within ``radius``. Each shard finds all its neighbour
    pairs but emits at most one edge per point.
    """

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        values = np.sort(shard["fingerprint"].to_numpy())
        parents = np.arange(len(values))
        for left, right in find_neighbour_pairs(
            values, shard["half"][0].as_py(), radius
        ):
            _union_sets(parents, left, right)
        roots = values[_find_roots(parents, np.arange(len(values)))]
        return pa.table(
            {"node": values[roots != values], "root": roots[roots != values]}
        )

    ship_package(points.sparkSession)
    shards = _assign_shards(points, radius, shard_points, store)
    return shards.groupBy("half", "shard").applyInArrow(
        find_shard_edges, "node long, root long"
    )


def find_neighbour_pairs(
    points: np.ndarray, half_mask: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of points within ``radius``.

    A pair is guaranteed to be found only if it is also within half the radius under ``half_mask``.
    """
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        values = points[indices]
        split = len(indices) > _LEAF_POINTS and _choose_split(
            values, half_mask, radius, _MAX_BRANCH_FRACTION
        )
        if split:
            distances = _hamming_distances(values, split.vantage, split.bits)
            stack.append(indices[distances <= split.limit + split.margin])
            stack.append(indices[distances > split.limit])
            continue
        step = max(1, _BLOCK_COMPARISONS // max(1, len(indices)))
        for start in range(0, len(indices), step):
            in_radius = (
                _hamming_distances(values[start : start + step, None], values[start:])
                <= radius
            )
            left, right = np.divmod(np.flatnonzero(in_radius), in_radius.shape[1])
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]


def _assign_shards(
    points: DataFrame, radius: int, shard_points: int, store: Store
) -> DataFrame:
    """Split oversized shards level by level and return (half, shard, fingerprint) rows."""
    shard_keys = ["half", "shard"]
    split_columns = [*shard_keys, *Split._fields]

    def choose_shard_split(sample: pa.Table) -> pa.Table:
        half_mask, shard = (sample[name][0].as_py() for name in shard_keys)
        split = _choose_split(
            np.sort(sample["fingerprint"].to_numpy()),
            half_mask,
            radius,
            _MAX_SHARD_FRACTION,
        )
        rows = np.array([[half_mask, shard, *split]] if split else [], np.int64)
        return pa.table(
            dict(zip(split_columns, rows.reshape(-1, len(split_columns)).T))
        )

    distance = bit_count(expr("(fingerprint ^ vantage) & bits"))
    sides = array(
        when(distance <= col("limit") + col("margin"), 0),
        when(distance > col("limit"), 1),
    )
    level = points.select(
        explode(lit(list(_HALF_MASKS))).alias("half"),
        lit(0).cast("long").alias("shard"),
        "fingerprint",
    )
    leaf_shards = []
    while True:
        oversized = store(
            level.groupBy(*shard_keys).count().where(col("count") > shard_points),
            "shards",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, leaf_shards, level)
        is_sampled = pmod(xxhash64("shard", "fingerprint"), "count") < _SAMPLE_POINTS
        samples = (
            level.join(oversized, shard_keys).where(is_sampled).groupBy(*shard_keys)
        )
        schema = ", ".join(f"`{name}` long" for name in split_columns)
        splits = store(
            samples.applyInArrow(choose_shard_split, schema), "vantage-points"
        )
        leaf_shards.append(level.join(splits, shard_keys, "left_anti"))
        routed = (
            level.join(splits, shard_keys)
            .withColumn("side", explode(sides))
            .dropna(subset="side")
        )
        child_shard = xxhash64("shard", "side").alias("shard")
        level = store(routed.select("half", child_shard, "fingerprint"), "tree-level")


def _choose_split(
    points: np.ndarray, half_mask: int, radius: int, max_fraction: float
) -> Split | None:
    """Return the candidate split that minimises the larger branch on a sample.

    Returns None if that branch still holds more than ``max_fraction`` of the sample.
    """
    rng = np.random.default_rng(
        [len(points), int(np.bitwise_xor.reduce(points)) % 2**64]
    )
    sample = points[:: max(1, len(points) // _SAMPLE_POINTS)]
    random_points = rng.integers(-(2**63), 2**63, _VANTAGE_TRIALS)
    vantage_points = np.append(rng.choice(points, _VANTAGE_TRIALS), random_points)
    best_fraction, best_split = max_fraction, None
    for mask, margin in ((half_mask, radius // 2), (_ALL_BITS, radius)):
        distances = _hamming_distances(vantage_points[:, None], sample, mask)
        counts = np.array(
            [np.bincount(row, minlength=65 + margin) for row in distances]
        )
        cdf = counts.cumsum(axis=1) / len(sample)
        fractions = np.maximum(cdf[:, margin:], 1 - cdf[:, :65])
        trial, limit = np.unravel_index(fractions.argmin(), fractions.shape)
        if fractions[trial, limit] <= best_fraction:
            best_fraction = fractions[trial, limit]
            best_split = Split(int(vantage_points[trial]), mask, int(limit), margin)
    return best_split


def _hamming_distances(
    left: np.ndarray, right: np.ndarray | int, mask: int = _ALL_BITS
) -> np.ndarray:
    return np.bitwise_count(((left ^ right) & mask).view(np.uint64))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
