import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from stallbook.llm import queries
from stallbook.llm.boosting import fit_boosted_trees
from stallbook.llm.quality_classifier import (
    score_quality,
    text_statistics,
    train_quality_model,
)
from stallbook.llm.quality_rules import (
    BAD,
    GOOD,
    estimate_vote_probabilities,
    judge_by_rules,
)
from tests.compare import collect_by_key, read_stored_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_low_quality_text,
    generate_text,
    words_of,
)


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).random((4_000, 3))
    labels = ((features[:, 0] > 0.4) != (features[:, 1] > 0.6)).astype(int)
    model = fit_boosted_trees(features[:3_000], labels[:3_000])
    assert (
        (model.probabilities(features[3_000:]) > 0.5) == labels[3_000:]
    ).mean() > 0.97


def test_text_statistics_are_independent_of_batching():
    texts = [
        text.encode()
        for text in (
            "",
            "a a a\na a a",
            generate_low_quality_text(2, 40),
            " ",
            "é😀",
            generate_text(0, 90),
        )
    ]
    batch_stats = text_statistics(texts)
    assert np.isfinite(batch_stats).all()
    assert (batch_stats == np.vstack([text_statistics([text]) for text in texts])).all()


def test_classifier_is_accurate_on_held_out_documents(spark, sample_data):
    labels_by_id = {
        doc_id: label for doc_id, label, _ in read_stored_rows(sample_data, "labels")
    }
    rows = queries.quality_classifier(spark, sample_data).collect()

    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_classifier_returns_neutral_score_without_valid_labels(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, "b")])
    labels = spark.sql(
        "FROM VALUES (1, NULL), (2, 7), (NULL, 1), (9, 1) labels(doc_id, quality)"
    )
    scored = score_quality(docs, train_quality_model(docs, labels))
    assert scored.select("score", "predicted").collect() == [(0.5, 0)] * 2


def plain_measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b\n", "\n", " \r\n", "#😀\t", " ", "<i>\v", "a b c d e f g h "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)]
    texts += [None, "", "a " * 8, "a " * 9]

    result = judge_by_rules(make_documents_df(spark, enumerate(texts)))

    assert [row[4:10] for row in sorted(result.collect())] == list(
        map(plain_measures, texts)
    )
    assert result.where(col("base_failed") & col("kept")).isEmpty()


def test_voting_rejects_low_quality_text_but_tolerates_one_failed_rule(spark):
    texts = [generate_text(seed, 80) for seed in range(150)] + [
        generate_low_quality_text(seed, 80) for seed in range(32)
    ]
    repeated_line_texts = [
        f"{generate_text(seed, 80)}\nla\nla\nla" for seed in range(10)
    ]
    rows_by_id = collect_by_key(
        judge_by_rules(
            make_documents_df(spark, enumerate(texts + repeated_line_texts))
        ),
        "doc_id",
    )
    assert [n for n in sorted(rows_by_id) if not rows_by_id[n].kept] == list(
        range(150, 182)
    )


def test_estimates_rule_accuracies_from_votes_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.85, 0.8, 0.55]
    true_labels = rng.choices([GOOD, BAD], [0.7, 0.3], k=20_000)
    vote_pattern_counts = Counter(
        tuple(label if rng.random() < accuracy else -label for accuracy in accuracies)
        for label in true_labels
    )
    good_fraction, vote_probabilities = estimate_vote_probabilities(
        vote_pattern_counts, len(accuracies)
    )
    # These rules contradict the prior, which biases each estimate by a few hundredths.
    assert good_fraction == pytest.approx(0.7, abs=0.04)
    assert [rule[GOOD][0] for rule in vote_probabilities] == pytest.approx(
        accuracies, abs=0.04
    )
