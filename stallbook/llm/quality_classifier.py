"""Score document quality with gradient-boosted trees trained on full-text features."""

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from stallbook.llm import tokens
from stallbook.llm.boosting import BoostedTrees, fit_boosted_trees
from stallbook.llm.workers import decode_texts, map_texts

# Characters are counted by Unicode category unless they are listed in an explicit class.
_UNICODE_CATEGORIES = ("L", "Lu", "M", "N", "P", "S", "Z")
_EXPLICIT_CHAR_CLASSES = ("\n", ".", ",;:", "!?", "#*$%&|<>")
_NUM_CHAR_CLASSES = 1 + len(_UNICODE_CATEGORIES) + len(_EXPLICIT_CHAR_CLASSES)

_NGRAM_LENGTHS = (1, 2, 5)
_NGRAM_HASH_BITS = np.uint64(40)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> BoostedTrees:
    """Train on a deterministic sample of up to ``max_rows`` rows of ``labels`` (doc_id, quality).

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting
    labels for an ID resolve to 0. With no usable labels, the model scores every document 0.5.
    """
    sample_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(sample_hash, "doc_id")
        .limit(max_rows)
    )
    features = map_texts(docs.sparkSession, text_statistics, "array<double>")
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(sample_hash.alias("draw"), features.alias("statistics"), "quality")
        .distinct()
        .orderBy("draw", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    values = examples["statistics"].combine_chunks().flatten().to_numpy()
    feature_matrix = values.reshape(len(examples), -1) if len(examples) else values
    return fit_boosted_trees(feature_matrix, examples["quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, P(quality = 1), and ``predicted``: 1 if ``score >= threshold``, else 0.

    Scores depend only on the text, so duplicate rows and identical texts score the same. Null text
    is treated as empty. Texts are never truncated, no shuffle is needed, and empty input returns
    an empty result.
    """
    score = map_texts(
        docs.sparkSession,
        lambda texts: model.probabilities(text_statistics(texts)),
        "double",
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return one row per text of size, character class, word length and repetition features."""
    decoded_texts = decode_texts(texts)
    words = tokens.split_words(decoded_texts, tokens.verbatim_alphabet())
    hashes = words.hashes()
    return np.column_stack(
        [
            _char_class_fractions(decoded_texts),
            *_word_length_features(words),
            *(
                feature
                for length in _NGRAM_LENGTHS
                for feature in _ngram_repetition_features(words, hashes, length)
            ),
            [_duplicate_line_fraction(text) for text in texts],
        ]
    )


@cache
def _build_char_class_table() -> np.ndarray:
    class_table = np.zeros(len(tokens.categories()), np.uint8)
    for class_id, category in enumerate(_UNICODE_CATEGORIES, 1):
        class_table[np.strings.startswith(tokens.categories(), category.encode())] = (
            class_id
        )
    for class_id, characters in enumerate(
        _EXPLICIT_CHAR_CLASSES, 1 + len(_UNICODE_CATEGORIES)
    ):
        class_table[list(characters.encode())] = class_id
    return class_table


def _char_class_fractions(texts: list[str]) -> np.ndarray:
    code_points, starts = tokens.code_points(texts)
    lengths = np.diff(starts, append=len(code_points))
    bin_ids = np.repeat(
        np.arange(len(texts)) * _NUM_CHAR_CLASSES, lengths
    ) + _build_char_class_table().take(code_points[1:])
    return (
        np.bincount(bin_ids, minlength=len(texts) * _NUM_CHAR_CLASSES).reshape(
            -1, _NUM_CHAR_CLASSES
        )
        / lengths[:, None]
    )


def _word_length_features(words: tokens.TokenizedTexts) -> list[np.ndarray]:
    word_counts = words.counts()
    lengths = words.ends - words.starts
    metrics = (lengths, lengths**2, lengths == 1, lengths <= 3, lengths >= 12)
    totals = (np.bincount(words.owners, metric, len(word_counts)) for metric in metrics)
    return [word_counts, *(total / np.maximum(word_counts, 1) for total in totals)]


def _ngram_repetition_features(
    words: tokens.TokenizedTexts, hashes: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return each text's repeats per word, for all n-grams and for the most frequent n-gram."""
    ngram_hashes, ngram_starts = tokens.hash_ngrams(hashes, words.owners, length)
    text_indices = words.owners[ngram_starts].astype(np.uint64)
    keys = np.sort(
        (text_indices << _NGRAM_HASH_BITS)
        | (ngram_hashes >> (np.uint64(64) - _NGRAM_HASH_BITS))
    )
    run_starts, occurrences = tokens.find_runs(keys)
    text_indices = (keys[run_starts] >> _NGRAM_HASH_BITS).astype(np.intp)
    word_counts = np.maximum(words.counts(), 1)
    max_repeats = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_repeats, text_indices, occurrences - 1)
    return [
        np.bincount(text_indices, occurrences - 1, len(word_counts)) / word_counts,
        max_repeats / word_counts,
    ]


def _duplicate_line_fraction(text: bytes) -> float:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return 1 - len(set(lines)) / len(lines) if lines else 0.0
