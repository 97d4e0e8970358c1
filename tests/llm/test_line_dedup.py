import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stallbook.llm.edit_distance import within_edits
from stallbook.llm.edit_join import find_near_duplicate_lines
from stallbook.llm.line_dedup import remove_repeated_lines
from stallbook.llm.storage import stored
from tests.llm.corpus import make_documents_df, edit_distance, generate_text


def apply_random_edits(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_line_dedup(texts, max_edits, chars_per_edit):
    def exceeds_edit_threshold(line, other):
        threshold = min(max_edits, max(len(line), len(other)) // chars_per_edit)
        return edit_distance(line, other) > threshold

    seen, cleaned = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            stripped = line.strip()
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= max_edits
            )
            if not stripped or all(
                exceeds_edit_threshold(line, other) for other in candidates
            ):
                retained_lines.append(line)
            if stripped:
                seen.add(line)
        cleaned.append("\n".join(retained_lines))
    return cleaned


def test_banded_bit_parallel_edit_distance_matches_reference(spark):
    rng = random.Random(0)
    left_texts = [
        "".join(rng.choices("ab😀", k=rng.randrange(14))) for _ in range(1_500)
    ]
    right_texts = [
        apply_random_edits(rng, left, rng.randrange(6), "ab😀") for left in left_texts
    ]
    pairs = spark.createDataFrame(pa.table({"left": left_texts, "right": right_texts}))

    predicates = [
        within_edits(col("left"), col("right"), max_edits) for max_edits in range(4)
    ]

    for left, right, *actual in pairs.select("*", *predicates).collect():
        assert actual == [
            edit_distance(left, right) <= max_edits for max_edits in range(4)
        ], (left, right)


@pytest.mark.parametrize(("max_edits", "bucket_lines"), [(0, 128), (2, 2), (3, 128)])
def test_similarity_join_matches_brute_force(spark, max_edits, bucket_lines):
    rng = random.Random(max_edits)
    base_lines = [
        "abababababab",
        "é" * 9,
        "abc",
        *(generate_text(seed, 4) for seed in range(5)),
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(7), "abé ]^")
        for _ in range(260)
    ]
    lines += [
        f"Posted by {generate_text(seed, 1, 'abcd')} at noon" for seed in range(80)
    ]
    lines += ["", " " * 9] * 2
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]

    result = remove_repeated_lines(
        make_documents_df(spark, enumerate(texts)), max_edits, 2, bucket_lines
    )

    assert [row.text for row in sorted(result.collect())] == brute_force_line_dedup(
        texts, max_edits, 2
    )


@pytest.mark.parametrize(("chars_per_edit", "bucket_lines"), [(1, 128), (10, 2)])
def test_dedup_matches_brute_force_across_line_lengths(
    spark, chars_per_edit, bucket_lines
):
    rng = random.Random(chars_per_edit)
    base_lines = ["".join(rng.choices("abcé", k=length)) for length in range(1, 25)]
    texts = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4), "abé😀")
        for _ in range(400)
    ]
    docs = make_documents_df(spark, enumerate(texts))

    result = remove_repeated_lines(docs, 2, chars_per_edit, bucket_lines)

    assert [row.text for row in sorted(result.collect())] == brute_force_line_dedup(
        texts, 2, chars_per_edit
    )


def test_edit_threshold_scales_with_longer_line(spark):
    cases = [
        ("Share", "Share", 1),
        ("no", "go", 0),
        ("a" * 9, "a" * 8 + "x", 0),
        ("b" * 9, "b" * 10, 1),
        ("c" * 19, "c" * 18 + "x", 1),
        ("d" * 19, "d" * 17 + "xx", 0),
        ("e" * 18, "e" * 20, 1),
        ("f" * 21, "f" * 19, 1),
        ("g" * 40, "g" * 37 + "xxx", 0),
    ]
    texts = [f"{earlier}\n{later}" for earlier, later, _ in cases]

    result = remove_repeated_lines(make_documents_df(spark, enumerate(texts)))

    counts = [(row.n_lines, row.n_removed) for row in sorted(result.collect())]
    assert counts == [(2, removed) for *_, removed in cases]


def test_removes_short_duplicates_and_matches_against_removed_lines(spark):
    texts = [
        "}\nAll rights reserved 2001\n\n}",
        "}\nAll rights reserved 2099\nsomething else altogether",
        "All rights reserved 1899",
        None,
    ]
    result = remove_repeated_lines(make_documents_df(spark, enumerate(texts)))

    assert [row[1:] for row in sorted(result.drop("lang", "source").collect())] == [
        ("}\nAll rights reserved 2001\n", 3, 1),
        ("something else altogether", 3, 2),
        ("", 1, 1),
        (None, 0, 0),
    ]


def test_near_duplicate_cluster_avoids_all_pairs_output(spark):
    base_line = generate_text(1, 12)
    variants = [
        base_line[:pos] + digit + base_line[pos + 1 :]
        for pos in range(50)
        for digit in "0123456789"
    ]
    indices = list(range(len(variants)))
    lines = pa.table({"line": variants, "place": indices, "line_id": indices[::-1]})

    duplicates = find_near_duplicate_lines(
        stored(spark.createDataFrame(lines), "lines"), 2, 4, stored
    )

    positions = [row.place for row in duplicates.collect()]
    assert set(positions) == set(indices[1:])
    assert len(positions) < len(indices) ** 2 / 10
