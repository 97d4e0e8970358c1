import numpy as np
import pytest

from stallbook.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    find_contamination,
)
from tests.compare import collect_by_key
from tests.llm.corpus import make_documents_df, generate_text


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, passage = (rng.integers(4, size=rng.integers(15)) for _ in range(2))
        scores = np.zeros((len(item) + 1, len(passage) + 1), int)
        for row, column in np.ndindex(len(item), len(passage)):
            diagonal_score = scores[row, column] + (
                MATCH if item[row] == passage[column] else MISMATCH
            )
            gap_score = max(scores[row, column + 1], scores[row + 1, column]) + GAP
            scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
        assert align(item, passage) == (
            scores.max(),
            *np.unravel_index(scores.argmax(), scores.shape),
        )


@pytest.mark.parametrize("block_chars", [300, 2**23])
def test_detects_exact_edited_and_partial_copies_but_not_short_quotes(
    spark, block_chars
):
    items = [generate_text(f"item {item_id}", 40) for item_id in range(3)]
    words = items[1].split()
    passages = [
        items[0],
        items[0].upper().replace(" ", ",\n"),
        " ".join("other" if i % 5 == 2 else word for i, word in enumerate(words)),
        " ".join(words[:12] + words[15:30] + ["three", "added", "words"] + words[30:]),
        " ".join(words[10:24]),
        f"{items[2]} {generate_text(0, 300)} {items[0]}",
        " ".join(words[:6]),
        " ".join(reversed(words)),
    ]
    texts = [
        f"{generate_text(n, 200)} é {text} {generate_text(-n, 9)}"
        for n, text in enumerate(passages)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    benchmark = make_benchmark_df(spark, items)

    rows_by_id = collect_by_key(
        find_contamination(docs, benchmark, block_chars=block_chars), "doc_id"
    )

    assert [
        [match[:2] for match in rows_by_id[n].matches] for n in range(len(texts))
    ] == [
        [(0, 1.0)],
        [(0, 1.0)],
        [(1, 0.7)],
        [(1, 0.85)],
        [(1, 0.35)],
        [(0, 1.0), (2, 1.0)],
        [],
        [],
    ]
    for doc_id in range(5):
        [match] = rows_by_id[doc_id].matches
        assert texts[doc_id][match.start : match.end] == passages[doc_id]


def test_detects_benchmark_item_present_in_every_document(spark):
    item = generate_text("item", 20)
    docs = make_documents_df(
        spark, [(doc_id, f"{generate_text(doc_id, 5)} {item}") for doc_id in range(500)]
    )
    result = find_contamination(docs, make_benchmark_df(spark, [item]))
    assert result.where("contaminated").count() == 500
    assert (
        find_contamination(docs, make_benchmark_df(spark, []))
        .where("contaminated")
        .isEmpty()
    )
