"""Exact substring deduplication: remove passages that already occur in an earlier document.

A count-min sketch filters out most word windows as unique. Only the remaining candidates are
grouped, by a 128-bit digest of their words. A word is much smaller than a digest, so candidates
are first shuffled as text passages to co-locate likely duplicates. Co-located windows are then
deduplicated locally before the shuffle by digest.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from stallbook.functions.skew import is_auto_broadcast
from stallbook.llm import tokens
from stallbook.llm.count_min import to_list_array, find_candidate_duplicates
from stallbook.llm.documents import DOC_KEY_COLUMNS, attach, document_key
from stallbook.llm.storage import scratch_tables, stored
from stallbook.llm.workers import decode_texts, map_slabs, split_into_chunks, text_bytes

_PASSAGE_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "version": pa.int64(),
        "first": pa.int32(),
        "text": pa.binary(),
        "least_hash": pa.int64(),
    }
)
_WINDOW_SCHEMA = pa.schema(
    {
        "digest_high": pa.int64(),
        "digest_low": pa.int64(),
        "doc": pa.int64(),
        "version": pa.int64(),
        "beaten": pa.bool_(),
        "starts": pa.list_(pa.int32()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, sketch_width_bits: int = 24
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words, space-separated).

    A word is removed if it falls in a window of ``window_words`` words that also occurs in a
    document with a smaller doc_id. Windows are matched against the original input. Repeats within
    a document, or between rows with the same id, are kept. Null text has zero words, long texts
    are never truncated, duplicate rows get identical results, and empty input gives empty output.
    ``sketch_width_bits`` affects only the query plan, not the result.
    """

    def remove_duplicate_windows(
        texts: pa.Array, firsts: pa.Array, lasts: pa.Array
    ) -> pa.Array:
        rows = zip(texts, firsts, lasts)
        results = (
            _remove_windows(text.as_py(), *runs, window_words) for text, *runs in rows
        )
        return pa.array(results, pa.struct(_RESULT_SCHEMA), size=len(texts))

    texts = docs.select(
        struct(*document_key()).alias("handle"), text_bytes().alias("text")
    )
    with scratch_tables() as store:
        candidates = find_candidate_duplicates(texts, window_words, sketch_width_bits)
        candidates = store(candidates.select("handle.*", "firsts", "lasts"), "suspects")
        if is_auto_broadcast(candidates):
            # With size statistics Spark broadcasts the duplicates too, avoiding a document shuffle.
            duplicates = stored(
                _verify_candidates(docs, candidates, window_words), "repeated-windows"
            )
        else:
            # Leave both joins in the caller's plan so that they reuse one shuffle of the documents.
            duplicates = _verify_candidates(
                docs, stored(candidates, "suspects"), window_words
            )
            # Spark splits a skewed join only if neither side comes directly from an aggregate.
            duplicates = duplicates.hint("rebalance")
    dedup_udf = arrow_udf(remove_duplicate_windows, from_arrow_schema(_RESULT_SCHEMA))
    return attach(
        docs,
        duplicates,
        lambda row: dedup_udf(text_bytes(), row["firsts"], row["lasts"]),
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, window_words: int
) -> DataFrame:
    """Return, per document key, the runs of candidate windows that occur in an earlier document."""
    # Use the same columns and join keys as ``attach`` so that both joins reuse one shuffle.
    joined = docs.select("doc_id", "text", *document_key()).join(
        candidates, DOC_KEY_COLUMNS
    )
    texts = joined.select(
        *document_key(), text_bytes().alias("text"), "firsts", "lasts"
    )
    passages = map_slabs(
        texts, lambda slab: _passages(slab, window_words), _PASSAGE_SCHEMA, order=[]
    )
    # Correctness does not depend on co-location, so Spark may split the partition of a hot hash.
    windows = map_slabs(
        passages.hint("rebalance", "least_hash"),
        lambda slab: _deduplicate_within_batch(slab, window_words),
        _WINDOW_SCHEMA,
        order=["least_hash", *DOC_KEY_COLUMNS, "first"],
    )
    # Nearly every row has a single start offset, and a scalar is cheaper to shuffle than an array.
    has_single_start = size("starts") == 1
    windows = windows.select(
        "digest_high",
        "digest_low",
        when(has_single_start, col("starts")[0]).alias("start"),
        when(~has_single_start, col("starts")).alias("starts"),
        "beaten",
        *DOC_KEY_COLUMNS,
    )
    earliest_doc = F.min("doc").over(Window.partitionBy("digest_high", "digest_low"))
    starts = concat(collect_list("start"), flatten(collect_list("starts")))
    return (
        windows.withColumn("beaten", col("beaten") | (col("doc") > earliest_doc))
        .where("beaten")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(starts).alias("starts"))
        .select(*DOC_KEY_COLUMNS, *_run_bounds(col("starts")))
    )


def _run_bounds(starts: Column) -> list[Column]:
    """Return the ``firsts`` and ``lasts`` of the consecutive runs in ``starts``.

    ``starts`` must be sorted and may contain duplicates.
    """

    def is_boundary(start: Column, neighbour_index: Column) -> Column:
        return coalesce(F.abs(get(starts, neighbour_index) - start) > 1, lit(True))

    return [
        F.filter(starts, lambda start, index: is_boundary(start, index - 1)).alias(
            "firsts"
        ),
        F.filter(starts, lambda start, index: is_boundary(start, index + 1)).alias(
            "lasts"
        ),
    ]


def _starts(firsts: pa.ListScalar, lasts: pa.ListScalar) -> np.ndarray:
    """Expand a text's run bounds into individual window start offsets."""
    firsts = firsts.values.to_numpy()
    lasts = lasts.values.to_numpy()
    return tokens.concat_ranges(firsts, lasts - firsts + 1)


def _passages(slab: pa.RecordBatch, window_words: int) -> Iterator[pa.RecordBatch]:
    """Yield the text and the minimum window hash (MinHash) of each run of candidate windows.

    The more windows two passages share, the more likely their MinHashes match (Broder, 1997).
    """
    for row_indices in split_into_chunks(slab["text"]):
        passage_rows = []
        for row in slab.take(row_indices).to_pylist():
            words = row["text"].split()
            for first, last in zip(row["firsts"], row["lasts"]):
                passage = words[first : last + window_words]
                # On a key collision, a run may belong to another document and be out of bounds.
                if len(passage) >= window_words:
                    passage_rows.append(
                        (row["doc"], row["version"], first, b" ".join(passage))
                    )
        if passage_rows:
            *keys, texts = zip(*passage_rows)
            yield pa.record_batch(
                [*keys, texts, _compute_min_hashes(texts, window_words)],
                _PASSAGE_SCHEMA,
            )


def _compute_min_hashes(passages: Sequence[bytes], window_words: int) -> np.ndarray:
    words = tokens.split_words(decode_texts(passages), tokens.verbatim_alphabet())
    hashes, starts = tokens.hash_ngrams(words.hashes(), words.owners, window_words)
    passage_offsets, _ = tokens.find_runs(words.owners[starts])
    return np.minimum.reduceat(hashes, passage_offsets).astype(np.int64)


def _deduplicate_within_batch(
    slab: pa.RecordBatch, window_words: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate windows in a batch, keeping the earliest document of each for global comparison.

    Each window yields one row per batch, however many documents share it. A document's confirmed
    duplicates are packed into one row flagged ``beaten``, with the document key as its digest.
    """
    passages = slab["text"].to_pylist()
    digests = {
        passage: _compute_window_digests(passage, window_words)
        for passage in set(passages)
    }
    digest_high, digest_low = np.concatenate(
        [digests[passage] for passage in passages]
    ).T
    window_counts = np.array([len(digests[passage]) for passage in passages])
    starts = tokens.concat_ranges(slab["first"].to_numpy(), window_counts)
    doc_keys = np.column_stack([slab[key].to_numpy() for key in DOC_KEY_COLUMNS])
    doc_keys, doc_indices = np.unique(doc_keys, axis=0, return_inverse=True)
    doc_indices = np.repeat(doc_indices, window_counts)
    doc, version = doc_keys[doc_indices].T

    order = np.lexsort((doc, digest_low, digest_high))
    offsets, counts = tokens.find_runs(digest_high[order], digest_low[order])
    duplicate_mask = doc[order] > np.repeat(doc[order[offsets]], counts)
    for is_duplicate, windows, keys in (
        (False, order[~duplicate_mask], (digest_high, digest_low)),
        (True, np.sort(order[duplicate_mask]), (doc, version)),
    ):
        windows = windows[np.argsort(doc_indices[windows], kind="stable")]
        offsets, _ = tokens.find_runs(
            doc_indices[windows], *(key[windows] for key in keys)
        )
        columns = [column[windows[offsets]] for column in (*keys, doc, version)]
        flags = np.full(len(offsets), is_duplicate)
        yield pa.record_batch(
            [*columns, flags, to_list_array(starts[windows], offsets)], _WINDOW_SCHEMA
        )


def _compute_window_digests(passage: bytes, window_words: int) -> np.ndarray:
    """Return each window's digest as two 64-bit halves. Words must be separated by one space."""
    offsets = [0, *accumulate(len(word) + 1 for word in passage.split())]
    bounds = zip(offsets, offsets[window_words:])
    digests = b"".join(
        [xxh3_128_digest(passage[start : end - 1]) for start, end in bounds]
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def _remove_windows(
    text: bytes, firsts: pa.ListScalar, lasts: pa.ListScalar, window_words: int
) -> tuple[int, int, str]:
    kept_words = words = text.split()
    if firsts.is_valid:
        windows_started = np.bincount(
            _starts(firsts, lasts), minlength=len(words)
        ).cumsum()
        windows_ended = np.append(np.zeros(window_words, np.int64), windows_started)[
            : len(words)
        ]
        kept_words = list(compress(words, (windows_started == windows_ended).tolist()))
    return (
        len(words),
        len(words) - len(kept_words),
        b" ".join(kept_words).decode(errors="replace"),
    )
