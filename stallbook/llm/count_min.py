"""A distributed count-min sketch of word windows that scales with corpus size.

Each window is counted by its anchor: the minimum-hash n-gram among those three quarters of its
length (winnowing; Schleimer et al., 2003). Equal windows have equal anchors, and adjacent windows
that select the same n-gram share one entry, so five 13-word windows emit about two keys.

An anchor's hash determines its shard and a 32-bit key that selects its counter in each row. Each
input batch (slab) sends every shard a sparse partial sketch: the keys it saw once and the keys it
saw more than once. The shard merges these and returns, per batch, the indices of the singleton
anchors that are estimated to be duplicated globally. Counters only overestimate, so there are no
false negatives. Nothing is broadcast, and a frequent anchor is shuffled only once per batch.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, length, struct
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from xxhash import xxh3_128_digest

from stallbook.llm import tokens
from stallbook.llm.workers import decode_texts, map_slabs, split_into_chunks

# One odd multiplier per row of the sketch.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)

_INT32_LIST_TYPE = pa.list_(pa.int32())


class _Schemas(NamedTuple):
    parts: pa.Schema
    answers: pa.Schema
    suspects: pa.Schema


def _build_schemas(handle_type: pa.DataType) -> _Schemas:
    # One partial sketch per batch holds the batch metadata: text handles, window counts per text
    # and per anchor, and the anchors duplicated within the batch.
    metadata_type = pa.struct(
        {
            "handles": pa.list_(handle_type),
            "sizes": _INT32_LIST_TYPE,
            "spans": pa.list_(pa.int8()),
            "repeats": _INT32_LIST_TYPE,
        }
    )
    result_schema = pa.schema(
        {"slab": pa.binary(), "numbers": _INT32_LIST_TYPE, "directory": metadata_type}
    )
    partial_schema = pa.schema(
        [
            ("shard", pa.int32()),
            ("once", _INT32_LIST_TYPE),
            ("often", _INT32_LIST_TYPE),
            *result_schema,
        ]
    )
    candidate_schema = pa.schema(
        {"handle": handle_type, "firsts": _INT32_LIST_TYPE, "lasts": _INT32_LIST_TYPE}
    )
    return _Schemas(partial_schema, result_schema, candidate_schema)


def find_candidate_duplicates(
    texts_df: DataFrame, window_words: int, width_bits: int
) -> DataFrame:
    """Return the ``starts`` of candidate duplicate windows in each ``handle``'s binary ``text``.

    ``firsts`` and ``lasts`` encode the same starts as contiguous ranges, which are much cheaper to
    shuffle. A handle is a numeric ID or a struct of numeric fields.

    Each shard has ``2 ** width_bits`` counters per row, and one shard is allocated per that many
    bytes of text. With five-letter words, the false positive rate for unique anchors is under 0.1%.
    """
    total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total_bytes / 2**width_bits))
    schemas = _build_schemas(to_arrow_type(texts_df.schema["handle"].dataType))

    def merge_shard(partials: pa.Table) -> pa.Table:
        return _merge_and_estimate(partials, width_bits)

    texts_df = texts_df.select("handle", "text")
    return (
        map_slabs(
            texts_df,
            lambda batch: _sketch_batch(batch, window_words, shards),
            schemas.parts,
        )
        .repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge_shard, from_arrow_schema(schemas.answers))
        .groupBy("slab")
        .applyInArrow(_locate_candidate_windows, from_arrow_schema(schemas.suspects))
        .groupBy("handle")
        .agg(collect_set(struct("firsts", "lasts")).alias("runs"))
        .selectExpr(
            "handle", "flatten(runs.firsts) AS firsts", "flatten(runs.lasts) AS lasts"
        )
        .withColumn(
            "starts", expr("flatten(zip_with(firsts, lasts, (a, b) -> sequence(a, b)))")
        )
    )


class CountMinSketch:
    """A count-min sketch whose counters saturate at 2, which is enough to detect duplicates."""

    def __init__(self, width_bits: int):
        self._shift = np.uint32(32 - width_bits)
        self._rows = np.zeros((len(_HASH_MULTIPLIERS), 2**width_bits), np.uint8)

    def add(self, keys: np.ndarray, count: int) -> None:
        for row, buckets in self._cells(keys):
            buckets.sort()
            row[buckets] = np.minimum(row.take(buckets) + count, 2)
            row[buckets[1:][buckets[1:] == buckets[:-1]]] = 2

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.minimum.reduce(
            [row.take(buckets) for row, buckets in self._cells(keys)]
        )

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = keys.astype(np.uint32)
        return zip(
            self._rows,
            ((keys * multiplier) >> self._shift for multiplier in _HASH_MULTIPLIERS),
        )


def to_list_array(values: np.ndarray, start_offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``start_offsets`` into an Arrow array of int32 lists."""
    offsets = np.append(start_offsets, len(values)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))


def _sketch_batch(
    batch: pa.RecordBatch, window_words: int, shards: int
) -> Iterator[pa.RecordBatch]:
    chunk_indices = split_into_chunks(batch["text"])
    chunk_anchors = (
        _hash_anchors(batch.take(indices), window_words) for indices in chunk_indices
    )
    hashes, spans, window_counts = map(np.concatenate, zip(*chunk_anchors))
    if not len(hashes):
        return
    sort_order = np.argsort(hashes)
    run_starts, counts = tokens.find_runs(hashes[sort_order])
    anchor_indices = sort_order[run_starts]
    is_singleton = counts == 1
    keys = hashes[anchor_indices]
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int32
    )
    target_shards = shard_ids[tokens.find_runs(shard_ids)[0]]

    def group_by_shard(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
        return to_list_array(
            values[mask], np.searchsorted(shard_ids[mask], target_shards)
        )

    duplicate_indices = sort_order[np.repeat(~is_singleton, counts)].astype(np.int32)
    handles = batch["handle"].take(np.concatenate(chunk_indices)).to_pylist()
    schema = _build_schemas(batch["handle"].type).parts
    metadata_values = (
        handles,
        window_counts.astype(np.int32),
        spans,
        duplicate_indices,
    )
    metadata = pa.array([metadata_values], schema.field("directory").type)
    batch_id = xxh3_128_digest(repr(handles).encode())
    has_metadata = np.arange(len(target_shards)) == int.from_bytes(batch_id) % len(
        target_shards
    )
    columns = {
        "shard": target_shards,
        "once": group_by_shard(keys, is_singleton),
        "often": group_by_shard(keys, ~is_singleton),
        "slab": pa.repeat(batch_id, len(target_shards)),
        "numbers": group_by_shard(anchor_indices, is_singleton),
        "directory": metadata.take(
            pa.array(np.zeros_like(target_shards), mask=~has_metadata)
        ),
    }
    yield pa.record_batch(columns, schema=schema)


def _hash_anchors(chunk: pa.RecordBatch, window_words: int) -> tuple[np.ndarray, ...]:
    """Return the anchor hashes, the window count per anchor and the window count per text."""
    words = tokens.split_words(
        decode_texts(chunk["text"].to_pylist()), tokens.verbatim_alphabet()
    )
    # An anchor spans at most as many windows as a window has n-grams, and its span must fit int8.
    ngrams_per_window = min(window_words // 4 + 1, np.iinfo(np.int8).max)
    ngram_hashes, ngram_starts = tokens.hash_ngrams(
        words.hashes(), words.owners, window_words - ngrams_per_window + 1
    )
    window_counts = np.maximum(words.counts() - window_words + 1, 0)
    starts = tokens.concat_ranges(
        np.searchsorted(words.owners[ngram_starts], np.arange(len(window_counts))),
        window_counts,
    )
    anchors = starts + np.argmin(
        [ngram_hashes[starts + offset] for offset in range(ngrams_per_window)], axis=0
    )
    run_starts, spans = tokens.find_runs(anchors)
    # Rehash, since minimum hashes are biased low and would skew keys towards the first shards.
    hashes = tokens.mix64(ngram_hashes[anchors[run_starts]])
    return hashes, spans.astype(np.int8), window_counts


def _merge_and_estimate(partials: pa.Table, width_bits: int) -> pa.Table:
    singleton_keys, duplicate_keys, anchor_indices = (
        _flatten_to_numpy(partials[name]) for name in ("once", "often", "numbers")
    )
    sketch = CountMinSketch(width_bits)
    sketch.add(singleton_keys, 1)
    sketch.add(duplicate_keys, 2)
    hit_indices = np.flatnonzero(sketch.estimate(singleton_keys) > 1)
    lengths = pc.list_value_length(partials["once"]).to_numpy()
    candidates = to_list_array(
        anchor_indices[hit_indices],
        np.searchsorted(hit_indices, np.cumsum(lengths) - lengths),
    )
    should_emit = pc.or_(
        pc.greater(candidates.value_lengths(), 0), partials["directory"].is_valid()
    )
    columns = {
        "slab": partials["slab"],
        "numbers": candidates,
        "directory": partials["directory"],
    }
    return pa.table(columns).filter(should_emit)


def _locate_candidate_windows(answers: pa.Table) -> pa.Table:
    """Map a batch's candidate anchor indices to contiguous window ranges within each text."""
    metadata = answers["directory"].drop_null()[0]
    handles, *int_arrays = (field.values for field in metadata.values())
    window_counts, spans, duplicate_indices = (
        values.to_numpy() for values in int_arrays
    )
    anchor_mask = np.zeros(len(spans), bool)
    anchor_mask[duplicate_indices] = anchor_mask[
        _flatten_to_numpy(answers["numbers"])
    ] = True
    window_mask = np.repeat(anchor_mask, spans)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)[window_mask]
    starts = tokens.concat_ranges(0, window_counts)[window_mask]
    run_starts, run_lengths = tokens.find_runs(
        text_indices, starts - np.arange(len(starts))
    )
    text_offsets, _ = tokens.find_runs(text_indices[run_starts])
    firsts, lasts = (
        to_list_array(starts[bounds], text_offsets)
        for bounds in (run_starts, run_starts + run_lengths - 1)
    )
    return pa.table(
        {
            "handle": handles.take(text_indices[run_starts[text_offsets]]),
            "firsts": firsts,
            "lasts": lasts,
        }
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
