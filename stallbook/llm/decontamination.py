"""Benchmark contamination detection using rare n-gram seeds and Smith-Waterman alignment.

Words are lowercased and punctuation is ignored. An n-gram is rare if its probability, estimated
from corpus-wide word frequencies, is low. Unlike counting the n-gram directly, this still works
for an item that has leaked into thousands of documents.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    isnotnull,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stallbook.llm import tokens
from stallbook.llm.documents import (
    DOC_KEY_COLUMNS,
    attach,
    bind,
    document_key,
    with_struct_fields,
)
from stallbook.llm.storage import stored
from stallbook.llm.workers import (
    decode_texts,
    map_texts,
    split_into_chunks,
    ship_package,
    text_bytes,
)

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

_MATCHES_DDL = "array<struct<item_id: long, score: double, start: int, end: int>>"


class MatchConfig(NamedTuple):
    """Thresholds for selecting seeds and accepting matches.

    Seeds are an item's n-grams of length ``seed_words`` with probability at most ``rare_chance``.
    Its ``min_seeds`` rarest n-grams are always included. A match must reach ``min_share`` of the
    item's maximum score, with that threshold clamped between the scores of ``min_words`` and
    ``enough_words`` matching words. Items shorter than ``min_words`` must match in full.
    """

    seed_words: int = 3
    rare_chance: float = 1e-7
    min_seeds: int = 6
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = 2**23,
) -> DataFrame:
    """Search texts for ``benchmark`` items (item_id, text), adding ``contaminated`` and ``matches``.

    Each match has the ``item_id``, a ``score`` (1 for a full exact match) and the ``start`` and
    ``end`` code point offsets of the best-aligned passage, with ties going to the earliest.
    Matches are sorted by item. Null or empty texts on either side never match, nor do items
    shorter than a seed. Items are deduplicated, duplicate documents get identical results, and
    empty input produces empty output.

    The benchmark is broadcast in blocks of about ``block_chars`` characters. Each block requires
    two full scans of the texts, without shuffling them: one to count words and one to align. The
    last block is aligned inline; only the matches from earlier blocks are joined back.
    """
    ship_package(docs.sparkSession)
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = max(
        1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    )
    block_id = pmod(xxhash64("item_id", "text"), num_blocks)
    *earlier_blocks, last_block = (
        items.where(block_id == i) for i in range(num_blocks)
    )

    def build_result(*earlier_matches: Column) -> Column:
        matches = concat(
            *earlier_matches,
            _find_matches(docs, _broadcast_seed_index(docs, last_block, config))
        )
        return bind(
            sort_array(array_distinct(matches)),
            lambda arr: struct(
                (size(arr) > 0).alias("contaminated"), arr.alias("matches")
            ),
        )

    def materialize_matches(items: DataFrame) -> DataFrame:
        index = _broadcast_seed_index(docs, items, config)
        match = explode_outer(_find_matches(docs, index)).alias("match")
        block_matches = stored(
            docs.select(*document_key(), match).where(isnotnull("match")), "matches"
        )
        index.destroy()
        return block_matches

    if not earlier_blocks:
        return with_struct_fields(docs, build_result())
    matches = reduce(DataFrame.union, map(materialize_matches, earlier_blocks))
    doc_matches = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set("match").alias("matches")
    )
    doc_matches = stored(doc_matches, "matches-per-document")
    return attach(
        docs, doc_matches, lambda row: build_result(coalesce(row["matches"], array()))
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman alignment score and its end offsets in item and passage.

    Each matrix row is vectorized. Gaps within a row are handled by a cumulative maximum over
    scores offset by the gap penalty.
    """
    gap_offsets = -GAP * np.arange(len(passage))
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        scores = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row[1:] = (
            np.maximum.accumulate(np.maximum(scores, 0) + gap_offsets) - gap_offsets
        )
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


class _SeedIndex:
    """Inverted index from seed n-grams to the items of one benchmark block."""

    def __init__(
        self,
        ids: list,
        words: tokens.TokenizedTexts,
        word_freqs: np.ndarray,
        config: MatchConfig,
    ):
        self._ids, self._rules = ids, config
        self._words = words.hashes()
        self._lengths = words.counts()
        self._firsts = np.cumsum(self._lengths) - self._lengths
        ngrams, positions = tokens.hash_ngrams(
            self._words, words.owners, config.seed_words
        )
        items = words.owners[positions]
        ngram_probs = np.prod(
            [word_freqs[positions + i] for i in range(config.seed_words)], axis=0
        )
        rank = pd.Series(ngram_probs).groupby(items).rank(method="first").to_numpy()
        seeds = np.flatnonzero(
            (ngram_probs <= config.rare_chance) | (rank <= config.min_seeds)
        )
        postings = pd.DataFrame(
            {"gram": ngrams[seeds], "item": items[seeds]}
        ).drop_duplicates()
        postings = postings.sort_values("gram")
        self._seed_firsts, self._seed_counts = tokens.find_runs(
            postings["gram"].to_numpy()
        )
        self._seeds = pd.Index(postings["gram"].to_numpy()[self._seed_firsts])
        self._seed_items = postings["item"].to_numpy()

    def matches(self, texts: list[str]) -> Iterator[tuple]:
        """Yield (text index, item_id, score, start, end) for each item found in a text."""
        words = _tokenize(texts)
        hashes = words.hashes()
        best = {}
        for text_idx, item_idx, low, high in self._passages(words, hashes):
            item_words = self._words[self._firsts[item_idx] :][
                : self._lengths[item_idx]
            ]
            score, item_end, end = align(item_words, hashes[low:high])
            if (
                score >= self._needed(len(item_words))
                and score > best.get((text_idx, item_idx), [0])[0]
            ):
                length = align(
                    item_words[:item_end][::-1], hashes[low : low + end][::-1]
                )[2]
                span = words.starts[low + end - length], words.ends[low + end - 1]
                best[text_idx, item_idx] = (
                    score,
                    *(int(pos - words.text_starts[text_idx]) for pos in span),
                )
        for (text_idx, item_idx), (score, start, end) in best.items():
            yield text_idx, self._ids[item_idx], score / (
                MATCH * self._lengths[item_idx]
            ), start, end

    def _needed(self, length: int) -> float:
        config = self._rules
        required_words = max(
            config.min_words, min(config.enough_words, config.min_share * length)
        )
        return MATCH * min(length, required_words)

    def _passages(
        self, words: tokens.TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple]:
        """Return (text, item, start word, end word) windows around seed hits, merging overlaps."""
        ngrams, positions = tokens.hash_ngrams(
            hashes, words.owners, self._rules.seed_words
        )
        seeds = self._seeds.get_indexer(ngrams)
        positions = positions[seeds >= 0]
        seeds = seeds[seeds >= 0]
        items = self._seed_items[
            tokens.concat_ranges(self._seed_firsts[seeds], self._seed_counts[seeds])
        ]
        order = np.argsort(items, kind="stable")
        items = items[order]
        positions = np.repeat(positions, self._seed_counts[seeds])[order]
        text_indices = words.owners[positions]
        radius = 2 * self._lengths[items]
        lows = np.maximum(
            positions - radius, np.searchsorted(words.owners, text_indices)
        )
        highs = np.minimum(
            positions + radius, np.searchsorted(words.owners, text_indices, "right")
        )
        starts, counts = tokens.find_runs(
            items, text_indices, np.cumsum(lows > np.roll(highs, 1))
        )
        return zip(
            text_indices[starts].tolist(),
            items[starts],
            lows[starts],
            highs[starts + counts - 1],
        )


def _tokenize(texts: list[str]) -> tokens.TokenizedTexts:
    return tokens.split_words(texts, tokens.folded_alphabet("LMN"))


def _broadcast_seed_index(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> Broadcast:
    block = items.collect()
    words = _tokenize([item.text for item in block])
    word_freqs = _compute_word_frequencies(docs, words.hashes())
    index = _SeedIndex([item.item_id for item in block], words, word_freqs, config)
    return docs.sparkSession.sparkContext.broadcast(index)


def _find_matches(docs: DataFrame, index: Broadcast) -> Column:
    """Return a column with each text's matches against one benchmark block."""

    def match_batch(texts: list[bytes]) -> list[list[tuple]]:
        matches = [[] for _ in texts]
        for text_idx, *match in index.value.matches(decode_texts(texts)):
            matches[text_idx].append(tuple(match))
        return matches

    return map_texts(docs.sparkSession, match_batch, _MATCHES_DDL)


def _compute_word_frequencies(docs: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each word in ``hashes``."""
    vocab_ids, vocabulary = pd.factorize(hashes)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(pd.Index(vocabulary))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Slot 0 counts out-of-vocabulary words.
        counts = np.zeros(len(vocab_bc.value) + 1, np.int64)
        for batch in batches:
            for chunk in map(batch["text"].take, split_into_chunks(batch["text"])):
                slots = (
                    vocab_bc.value.get_indexer(
                        _tokenize(decode_texts(chunk.to_pylist())).hashes()
                    )
                    + 1
                )
                counts += np.bincount(slots, minlength=len(counts))
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_words, "slot long, count long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    vocab_bc.destroy()
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return counts[vocab_ids + 1] / max(counts.sum(), 1)
