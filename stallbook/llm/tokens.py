"""Vectorised tokenisation of text batches into NumPy arrays of word offsets and hashes."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

WHITESPACE = " \t\n\v\f\r"

# The multiplier is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Words as offset ranges into ``points``, the concatenated texts with 0 as the delimiter."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    text_starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=len(self.text_starts))

    def hashes(self) -> np.ndarray:
        """Return a position-independent 64-bit hash of each word."""
        powers = _powers(_HASH_BASE, len(self.points))
        last = len(powers) - 1
        shifted = np.add.reduceat(powers * self.points, self.starts)
        return mix64(
            shifted
            * powers[last - self.starts]
            * np.uint64(pow(_HASH_BASE, -last, 2**64))
        )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the space-joined, space-padded texts and each text's offset."""
    points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    padded_lengths = np.array([len(text) + 1 for text in texts], np.int64)
    return points, np.cumsum(padded_lengths) - padded_lengths + 1


def split_words(texts: Sequence[str], alphabet: np.ndarray) -> TokenizedTexts:
    """Tokenise texts. ``alphabet`` maps code points to normalised values, and delimiters to 0."""
    points, text_starts = code_points(texts)
    points = alphabet.take(points)
    boundaries = np.flatnonzero(np.diff(points != 0)) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    counts = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
    return TokenizedTexts(
        points, starts, ends, np.repeat(np.arange(len(texts)), counts), text_starts
    )


@cache
def categories() -> np.ndarray:
    """Return the two-letter Unicode category of every code point."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )


@cache
def verbatim_alphabet() -> np.ndarray:
    """Return a lookup table that splits on ASCII whitespace without normalising words."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[list(WHITESPACE.encode())] = 0
    return alphabet


@cache
def folded_alphabet(major_categories: str) -> np.ndarray:
    """Return a lookup table for lowercased words in the given Unicode categories, such as "LN"."""
    is_word = np.isin(
        categories().astype("S1"), [major.encode() for major in major_categories]
    )
    alphabet = np.zeros(len(is_word), np.uint32)
    alphabet[is_word] = [
        ord(chr(point).lower()[0]) for point in np.flatnonzero(is_word).tolist()
    ]
    return alphabet


def hash_ngrams(
    hashes: np.ndarray, group_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram of ``length`` items within a single group."""
    count = max(0, len(hashes) - length + 1)
    ngram_hashes = np.full(count, length, np.uint64)
    for offset in range(length):
        ngram_hashes *= np.uint64(_HASH_BASE)
        ngram_hashes += hashes[offset : offset + count]
    starts = np.flatnonzero(group_ids[:count] == group_ids[length - 1 :])
    return mix64(ngram_hashes[starts]), starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so that any subset of the output bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(29))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of every run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
