"""Detect near-duplicate documents by clustering SimHash fingerprints on Hamming distance."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, struct
from xxhash import xxh64_intdigest

from stallbook.functions.skew import look_up
from stallbook.llm.components import find_connected_components
from stallbook.llm.documents import (
    DOC_KEY_COLUMNS,
    attach,
    document_key,
    select_documents,
)
from stallbook.llm.storage import Store, scratch_tables, stored
from stallbook.llm.vantage_trees import find_spanning_edges
from stallbook.llm.workers import map_texts

_HASH_SEED = 42


class SimHashConfig(NamedTuple):
    """Shingle size (``shingle_words``) and maximum Hamming distance of a match (``max_distance``).

    ``shard_points``, the number of fingerprints searched per task, affects only the execution plan.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_points: int = 100_000


def group_near_duplicates(
    docs: DataFrame, similarity: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id``, the cluster's smallest doc_id.

    Null texts and texts with no words have fingerprint zero and are clustered normally. Each
    distinct fingerprint is searched once, regardless of row count. Duplicate rows get identical
    results, a cluster with only null IDs has a null ``component_id``, and empty input returns an
    empty result.
    """
    with scratch_tables() as store:
        fingerprints = _compute_fingerprints(docs, similarity, store)
        clusters = store(
            _cluster_fingerprints(fingerprints, similarity, store), "classes"
        )
        component_ids = clusters.groupBy("root").agg(
            F.min("first.doc_id").alias("component_id")
        )
        component_lookup = look_up(
            clusters,
            store(component_ids, "component-ids"),
            "root",
            spread_by=["fingerprint"],
        )
        component_lookup = component_lookup.select("fingerprint", "component_id")
        members = look_up(
            fingerprints, component_lookup, "fingerprint", spread_by=DOC_KEY_COLUMNS
        )
        members = stored(
            members.dropDuplicates(DOC_KEY_COLUMNS), "near-duplicate-groups"
        )
    return attach(
        docs,
        members,
        lambda member: struct(
            format_string("%016x", member["fingerprint"]).alias("fingerprint"),
            member["component_id"].alias("component_id"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per cluster: the smallest doc_id, breaking ties by smallest text hash."""
    with scratch_tables() as store:
        clusters = _cluster_fingerprints(
            _compute_fingerprints(docs, similarity, store), similarity, store
        )
        representatives = (
            clusters.groupBy("root")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        return select_documents(docs, stored(representatives, "group-representatives"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash (bits set in over half the shingle hashes), ignoring ASCII case."""
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _compute_fingerprints(
    docs: DataFrame, similarity: SimHashConfig, store: Store
) -> DataFrame:
    fingerprint_col = map_texts(
        docs.sparkSession,
        lambda texts: [fingerprint(text, similarity.shingle_words) for text in texts],
        "long",
    )
    return store(
        docs.select(*document_key(), "doc_id", fingerprint_col.alias("fingerprint")),
        "fingerprints",
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, similarity: SimHashConfig, store: Store
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and cluster ``root``."""
    first_doc = F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(first_doc), "distinct-fingerprints"
    )
    edges = find_spanning_edges(
        distinct_fingerprints, similarity.max_distance, similarity.shard_points, store
    )
    roots = find_connected_components(edges, store).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))
