"""PII detection and masking tests. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from stallbook.llm import queries
from stallbook.llm.personal_data import find_spans, mask_personal_data
from tests.llm.corpus import make_documents_df, make_arrow_table


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(v // 10 + v % 10 for v in weighted_digits) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def test_anchor_based_search_matches_full_regex_scan():
    rng = random.Random(0)
    fragments = [
        *"@.+- (a0é😀٣",
        "b.c",
        "@d.e",
        "1.",
        "25.",
        "256",
        "4242",
        "4242 4242",
        "+49",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(18)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [
            span for span in find_spans(text) if span.kind in PATTERNS
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("spelled_email", "Ask ", "ann.lee [at] example [dot] org", "."),
        ("ipv6", "from ", "2001:db8::8a2e:370", ", twice"),
        ("local_phone", "Tel: ", "(555) 010-0199", " today"),
        ("street_address", "at ", "221B Old Mill Road", ", upstairs"),
        ("iban", "IBAN: ", "GB82 WEST 1234 5698 7654 32", " please"),
        ("account", "account no. ", "0012-3456-78", "."),
        ("national_id", "SSN ", "000-12-3456", ""),
        ("login", "ftp://", "ann:hunter2", "@localhost/"),
        ("secret", 'access_token = "', "0f0f0f0f0f0f", '"'),
    ],
)
def test_detects_additional_pii_types_from_context(kind, before, value, after):
    assert find_spans(before + value + after) == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "IBAN GB83 WEST 1234 5698 7654 32",
        "The hotel 5550100199 took into account 12 guests at 10:30:15 on the road.",
        "std::vector, a secret: something, https://example.org:8080/a, Version 2.0.",
        "9" * 100_000 + ".1.1.1",
        "@" * 50_000 + "a" * 50_000 + ":" * 50_000,
    ],
    ids=range(5),
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert find_spans(text) == []


def test_masks_overlapping_spans_once(spark):
    docs = make_documents_df(
        spark, [(1, "😀 10.0.0.1@example.org or 10.0.0.2."), (2, None), (3, "")]
    )
    masked = sorted(mask_personal_data(docs).collect())
    assert [row.text for row in masked] == ["😀 [email] or [ip].", None, ""]


def test_query_lists_all_spans_and_hashes_basic_spans(spark, tmp_path):
    rows = [(1, "😀 1.2.3.4 a@b.co token=0f0f0f0f"), (2, None)]
    pq.write_table(make_arrow_table(rows), tmp_path / "documents.parquet")
    basic_spans = "email:10:16,ip:2:9"
    assert sorted(queries.personal_data(spark, tmp_path).collect()) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(basic_spans.encode()).hexdigest(),
            f"{basic_spans},secret:23:31",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
