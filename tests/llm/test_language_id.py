from itertools import pairwise, product

import numpy as np
import pytest

from stallbook.llm import queries
from stallbook.llm.chains import ChainPosteriors
from stallbook.llm.language_id import label_texts, train_language_model
from tests.compare import read_stored_rows
from tests.llm.corpus import make_documents_df, generate_text

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeioklmn", "bb": "aeiostvz", "cc": "aeiжяюцн"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(30)
    ]
    return train_language_model(
        make_documents_df(spark, [*rows, (99, "123", "dd"), (98, "word", None)])
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for indices in filter(len, np.split(np.arange(12), np.cumsum(lengths))):
        paths = list(product(range(3), repeat=len(indices)))
        path_scores = [
            scores[indices, p].sum() + sum(transitions[t] for t in pairwise(p))
            for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[indices, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability

    posteriors = ChainPosteriors(scores, lengths, transitions)

    assert np.allclose(posteriors.marginals(), marginals)
    assert np.allclose(posteriors.expected_transitions(), transition_counts)


def test_detects_language_switch_and_labels_ambiguous_words_from_context(model):
    first = f"{generate_text(100, 30, ALPHABETS['cc'])} ae ia {generate_text(101, 30, ALPHABETS['cc'])} жяю"
    second = f"stvz {generate_text(102, 20, ALPHABETS['bb'])}"
    [(lang, score, spans)] = label_texts(model, [f"{first}. {second}"])

    assert spans == [
        ("cc", 0, len(first)),
        ("bb", len(first) + 2, len(first) + 2 + len(second)),
    ]
    assert (lang, score) == ("cc", pytest.approx(0.75, abs=0.02))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_texts_without_letters_are_undetermined(model):
    assert model.languages == list(ALPHABETS)
    assert label_texts(model, ["", "12 + 3!", "́", "Ⅷ"]) == [("und", 0.0, [])] * 4


def test_language_id_is_accurate_on_held_out_documents(spark, sample_data):
    expected_langs = {
        row[0]: row[2] for row in read_stored_rows(sample_data, "documents")
    }
    rows = queries.language_id(spark, sample_data).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
