"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a lowercased run of letters. Its features are character n-grams, affixes and lexicon
membership. Learned transition scores use neighbouring words to disambiguate words shared by several
languages, while still detecting real language switches within a text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from stallbook.llm import tokens
from stallbook.llm.chains import ChainPosteriors
from stallbook.llm.documents import with_struct_fields
from stallbook.llm.workers import decode_texts, map_texts, ship_package

UNDETERMINED = "und"

# Weights take 512 KiB per language, so this also bounds the size of the broadcast model.
MAX_LANGUAGES = 256

_NUM_FEATURES = 2**17
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (3, 4)
_LEXICON_WORDS = 300

_TRAINING_STEPS = 150
_CHAINS_PER_STEP = 96
_MAX_RUN_WORDS = 40
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5

# Inference is vectorized across texts, so larger chunks need fewer iterations overall.
_CHUNK_BYTES = 2**20

_RESULT_DDL = (
    "struct<lang_pred: string, score: double,"
    " lang_spans: array<struct<lang: string, start: int, end: int>>>"
)


class LanguageModel(NamedTuple):
    """CRF parameters. ``lexicon`` maps each frequent word's hash to a code for its language set."""

    languages: list[str]
    lexicon: pd.Series
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame, max_documents: int = 8_000, excerpt_chars: int = 600, seed: int = 0
) -> LanguageModel:
    """Train a model on documents with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``max_documents``, balanced across languages, and takes one excerpt of
    ``excerpt_chars`` from each at a random offset. Each document has a single language label, so
    language switches are learned from chains that concatenate runs of words from two excerpts.
    """
    sample = _sample_excerpts(docs, max_documents, excerpt_chars, seed)
    languages = sorted({lang for lang, _ in sample})
    words = _tokenize([excerpt for _, excerpt in sample])
    labels = np.array([languages.index(lang) for lang, _ in sample], np.intp)[
        words.owners
    ]
    hashes = words.hashes()
    model = LanguageModel(
        languages,
        _build_lexicon(hashes, labels),
        np.zeros((len(languages), _NUM_FEATURES), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    if len(hashes):
        _fit(model, words, hashes, labels, np.random.default_rng(seed))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, based only on each document's full text.

    ``lang_pred`` is the language with the largest expected fraction of words, with ties broken
    alphabetically, and ``score`` is that fraction. ``lang_spans`` lists single-language spans as
    code point offsets. Texts that are null, empty or have no letters get "und", score 0 and no
    spans, as do all texts if the model has no languages. Duplicate rows get identical results,
    empty input produces empty output, and no shuffle is needed.
    """
    ship_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def label_batch(texts: list[bytes]) -> list[tuple]:
        return label_texts(model_bc.value, decode_texts(texts))

    return with_struct_fields(
        docs, map_texts(docs.sparkSession, label_batch, _RESULT_DDL, _CHUNK_BYTES)
    )


def label_texts(model: LanguageModel, texts: list[str]) -> list[tuple]:
    """Return (language, score, spans) for each text."""
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    words = _tokenize(texts)
    if not model.languages or not len(words.starts):
        return results
    vocab_ids, hashes = pd.factorize(words.hashes())
    word_indices = np.empty(len(hashes), np.intp)
    word_indices[vocab_ids] = np.arange(len(vocab_ids))
    scores = _compute_emission_scores(
        model, *_extract_features(model, words, word_indices, hashes)
    ).take(vocab_ids, axis=0)
    marginals = ChainPosteriors(scores, words.counts(), model.transitions).marginals()

    labels = marginals.argmax(axis=1)
    spans = [[] for _ in texts]
    for run_start, count in zip(*tokens.find_runs(words.owners, labels)):
        text_idx = words.owners[run_start]
        offset = words.text_starts[text_idx]
        start = words.starts[run_start] - offset
        end = words.ends[run_start + count - 1] - offset
        spans[text_idx].append(
            (model.languages[labels[run_start]], int(start), int(end))
        )
    run_starts, counts = tokens.find_runs(words.owners)
    mean_probs = np.minimum(np.add.reduceat(marginals, run_starts) / counts[:, None], 1)
    for text_idx, probs in zip(words.owners[run_starts], mean_probs):
        if any(map(str.isalpha, texts[text_idx])):
            results[text_idx] = (
                model.languages[probs.argmax()],
                float(probs.max()),
                spans[text_idx],
            )
    return results


def _tokenize(texts: list[str]) -> tokens.TokenizedTexts:
    return tokens.split_words(texts, tokens.folded_alphabet("LM"))


def _sample_excerpts(
    docs: DataFrame, limit: int, length: int, seed: int
) -> list[tuple[str, str]]:
    valid_docs = docs.select("lang", "text").dropna().where(col("text").rlike(r"\p{L}"))
    lang_counts = (
        valid_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    if not lang_counts:
        return []
    lang_count = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    sample_hash = pmod(xxhash64(lit(seed), "text"), 2**31)
    # Estimate each document's rank within its language so the lowest ranks form a balanced sample.
    rank = sample_hash / 2**31 * lang_count
    start = sample_hash % greatest(F.length("text") - length + 1, lit(1))
    excerpt = substring("text", start.cast("int") + 1, length)
    ranked = valid_docs.select(rank.alias("rank"), "lang", excerpt.alias("excerpt"))
    candidates = (
        ranked.where(col("rank") < limit).distinct().orderBy("rank", "lang", "excerpt")
    )
    return [(row.lang, row.excerpt) for row in candidates.take(limit)]


def _build_lexicon(hashes: np.ndarray, labels: np.ndarray) -> pd.Series:
    counts = (
        pd.DataFrame({"word": hashes, "label": labels}).value_counts().reset_index()
    )
    top_words = counts.groupby("label").head(_LEXICON_WORDS)
    codes = tokens.mix64(
        top_words["label"].to_numpy(np.uint64) + np.uint64(1)
    ) >> np.uint64(16)
    return pd.Series(codes).groupby(top_words["word"].to_numpy()).sum()


def _extract_features(
    model: LanguageModel,
    words: tokens.TokenizedTexts,
    word_indices: np.ndarray,
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row ids (positions in ``word_indices``) and hashed feature ids."""
    row_ids = np.arange(len(word_indices))
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    padded_lengths = ends - starts + 2
    letters = words.points[tokens.concat_ranges(starts - 1, padded_lengths)].astype(
        np.uint64
    )
    letter_rows = np.repeat(row_ids, padded_lengths)

    entries = model.lexicon.index.get_indexer(hashes)
    in_lexicon = entries >= 0
    pairs = [
        (row_ids, hashes),
        (row_ids[in_lexicon], model.lexicon.to_numpy()[entries[in_lexicon]]),
    ]
    for length in _NGRAM_LENGTHS:
        ngrams, ngram_starts = tokens.hash_ngrams(letters, letter_rows, length)
        pairs.append((letter_rows[ngram_starts], ngrams))
    for side, (offsets, direction) in enumerate([(starts, 1), (ends - 1, -1)], 1):
        affixes = np.full(len(word_indices), side << 40, np.uint64)
        for length in range(1, max(_AFFIX_LENGTHS) + 1):
            positions = np.clip(offsets + direction * (length - 1), starts - 1, ends)
            affixes = tokens.mix64(affixes + words.points[positions])
            if length in _AFFIX_LENGTHS:
                pairs.append((row_ids, affixes))
    feature_rows, features = map(np.concatenate, zip(*pairs))
    return feature_rows, (features & np.uint64(_NUM_FEATURES - 1)).astype(np.intp)


def _compute_emission_scores(
    model: LanguageModel, feature_rows: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(feature_rows, weights.take(features)) for weights in model.weights]
    )


def _generate_training_batches(
    words: tokens.TokenizedTexts, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, chain lengths) batches. Half of the chains use a single excerpt."""
    excerpt_starts, counts = tokens.find_runs(words.owners)
    for _ in range(_TRAINING_STEPS):
        excerpts = rng.integers(len(excerpt_starts), size=(_CHAINS_PER_STEP, 2))
        excerpts[::2, 1] = excerpts[::2, 0]
        lengths = rng.integers(
            1, np.minimum(counts[excerpts], _MAX_RUN_WORDS), endpoint=True
        )
        starts = excerpt_starts[excerpts] + rng.integers(
            0, counts[excerpts] - lengths, endpoint=True
        )
        yield tokens.concat_ranges(starts.ravel(), lengths.ravel()), lengths.sum(axis=1)


def _fit(
    model: LanguageModel,
    words: tokens.TokenizedTexts,
    hashes: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Maximize conditional likelihood with AdaGrad. Gradients are observed minus expected counts."""
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for word_indices, lengths in _generate_training_batches(words, rng):
        feature_rows, features = _extract_features(
            model, words, word_indices, hashes[word_indices]
        )
        posteriors = ChainPosteriors(
            _compute_emission_scores(model, feature_rows, features),
            lengths,
            model.transitions,
        )
        targets = np.eye(len(model.languages))[labels[word_indices]]

        errors = (targets - posteriors.marginals()).T
        gradients = np.array(
            [
                np.bincount(features, error[feature_rows], _NUM_FEATURES)
                for error in errors
            ]
        )
        _apply_adagrad_step(
            model.weights,
            weight_accumulator,
            gradients.astype(np.float32),
            _LEARNING_RATE,
        )

        next_indices = np.flatnonzero(tokens.concat_ranges(0, lengths))
        gradients = (
            targets[next_indices - 1].T @ targets[next_indices]
            - posteriors.expected_transitions()
        )
        _apply_adagrad_step(
            model.transitions,
            transition_accumulator,
            gradients,
            _TRANSITION_LEARNING_RATE,
        )


def _apply_adagrad_step(
    params: np.ndarray,
    accumulator: np.ndarray,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradients**2
    params += learning_rate * gradients / np.sqrt(accumulator)
