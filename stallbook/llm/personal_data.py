"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds candidate anchors: at-signs, plus signs, digits, URL schemes and
keywords. A small parser for each PII type then expands the anchor to its boundaries and validates
it. Parsers never search the full text or rescan consumed input, so runtime is linear in text length.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stallbook.llm.workers import decode_texts, map_texts


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The range consumed around an anchor. Substrings of an invalid match are not retried."""

    start: int
    end: int
    valid: bool


_Parser = Callable[[str, int, int], _ParseResult | None]

_EMAIL_LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?i) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_DOTTED_NUMBERS = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6_TAIL = re.compile(r"[0-9A-Fa-f:]*+")
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]{1,20}){1,3}\Z"
)
_STREET_ADDRESS_LOOKBACK = 80

# Patterns for the text after a keyword; the capture group holds the PII value.
_LABEL = r"(?i: ?(?:number|no\.?|nr\.?|#))? ?[:=]? ?"
_IBAN = _LABEL + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
_ACCOUNT = _LABEL + r"([0-9](?:[ -]?[0-9]){5,19})\b"
_NATIONAL_ID = _LABEL + r"([0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{6,9})\b"
_LOCAL_PHONE = _LABEL + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})\b"
_SECRET = r"""["']? ?[:=] ?["']?([^\s"',;]{8,}+)"""
_URL_CREDENTIALS = r"([^\s/:@]++:[^\s/@]++)@"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the kind, start and end of every PII match in the full text.

    Offsets are in code points, with exclusive ends. Spans are sorted in :data:`PII_TYPES` order,
    then by start, and only spans of different types can overlap. Null or empty text has no spans.
    Rows are processed independently with no shuffle, so duplicate rows get identical spans and
    empty input returns an empty result.
    """
    spans = map_texts(
        docs.sparkSession,
        lambda texts: [find_spans(text) for text in decode_texts(texts)],
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("spans", spans)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with a type placeholder such as "[email]". Null text stays null."""
    masked = map_texts(
        docs.sparkSession, lambda texts: list(map(mask, decode_texts(texts))), "string"
    )
    return docs.withColumn("text", when(col("text").isNotNull(), masked))


def find_spans(text: str) -> list[Span]:
    spans_by_type = defaultdict(list)
    consumed_until = defaultdict(int)
    for last_index, (length, pii_types) in _build_automaton().iter(text):
        start = last_index + 1 - length
        for pii_type in pii_types:
            if start >= consumed_until[pii_type] and (
                result := _RULES[pii_type][1](text, start, last_index + 1)
            ):
                span_start = max(result.start, consumed_until[pii_type])
                # A match that expands left needs at least one unconsumed character before its anchor.
                if result.valid and (span_start < start or result.start >= start):
                    spans_by_type[pii_type].append(
                        Span(pii_type, span_start, result.end)
                    )
                elif result.valid:
                    continue
                consumed_until[pii_type] = result.end
    return [span for pii_type in PII_TYPES for span in spans_by_type.get(pii_type, ())]


def mask(text: str) -> str:
    """Mask PII, merging overlapping spans into one placeholder with the earliest span's type."""
    parts, position = [], 0
    for span in sorted(find_spans(text), key=lambda span: span.start):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _find_run_start(text: str, end: int, characters: frozenset[str]) -> int:
    while end and text[end - 1] in characters:
        end -= 1
    return end


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _parse_email(
    text: str, start: int, end: int, domains: re.Pattern = _DOMAIN
) -> _ParseResult | None:
    local_part_start = _find_run_start(text, start, _EMAIL_LOCAL_CHARACTERS)
    domain = domains.match(text, end)
    return (
        _ParseResult(local_part_start, domain.end(), True)
        if domain and local_part_start < start
        else None
    )


def _parse_obfuscated_email(text: str, start: int, end: int) -> _ParseResult | None:
    return _parse_email(
        text, start - text.endswith(" ", 0, start), end, _OBFUSCATED_DOMAIN
    )


def _parse_ipv4(text: str, start: int, _end: int) -> _ParseResult:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    valid = bool(match[1]) and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return _ParseResult(start, match.end(), valid)


def _parse_card(text: str, start: int, _end: int) -> _ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return _ParseResult(
        start, match.end(), 16 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _parse_phone(text: str, start: int, _end: int) -> _ParseResult | None:
    match = _PHONE.match(text, start)
    return match and _ParseResult(
        start, match.end(), 8 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_ipv6(text: str, start: int, end: int) -> _ParseResult:
    span_start = _find_run_start(text, start, _IPV6_CHARACTERS)
    span_end = _IPV6_TAIL.match(text, end).end()
    groups = [group for group in text[span_start:span_end].split(":") if group]
    inside_word = (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    return _ParseResult(
        span_start,
        span_end,
        len(groups) > 2 and not inside_word and _is_ipv6(text[span_start:span_end]),
    )


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def _parse_street_address(text: str, start: int, end: int) -> _ParseResult | None:
    if text[end - 1].isalpha() and text[end : end + 1].isalnum():
        return None
    prefix = _STREET_ADDRESS_PREFIX.search(
        text, max(0, start - _STREET_ADDRESS_LOOKBACK), start
    )
    return prefix and _ParseResult(prefix.start(), end, True)


def _make_keyword_parser(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> _Parser:
    """Build a parser for the value after a keyword, ignoring keywords that end a longer word."""
    value_regex = re.compile(pattern)

    def parse(text: str, start: int, end: int) -> _ParseResult | None:
        if start and text[start - 1 : start + 1].isalpha():
            return None
        match = value_regex.match(text, end)
        return match and _ParseResult(*match.span(1), is_valid(match[1]))

    return parse


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_secret(value: str) -> bool:
    return any(map(str.isdigit, value))


# Maps each PII type to its anchors and parser.
_RULES: dict[str, tuple[tuple[str, ...], _Parser]] = {
    "email": (("@",), _parse_email),
    "ip": (tuple(string.digits), _parse_ipv4),
    "card": (tuple(string.digits), _parse_card),
    "phone": (("+",), _parse_phone),
    "spelled_email": (("[at]", "(at)"), _parse_obfuscated_email),
    "ipv6": ((":",), _parse_ipv6),
    "local_phone": (
        ("tel", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(_LOCAL_PHONE),
    ),
    "street_address": (
        (
            " street",
            " st.",
            " avenue",
            " ave.",
            " road",
            " rd.",
            " lane",
            " boulevard",
            " drive",
        ),
        _parse_street_address,
    ),
    "iban": (("iban",), _make_keyword_parser(_IBAN, _is_iban)),
    "account": (("account", "acct"), _make_keyword_parser(_ACCOUNT)),
    "national_id": (
        ("ssn", "social security", "passport"),
        _make_keyword_parser(_NATIONAL_ID),
    ),
    "login": (("://",), _make_keyword_parser(_URL_CREDENTIALS)),
    "secret": (
        ("token", "password", "passwd", "secret", "api_key", "apikey"),
        _make_keyword_parser(_SECRET, _is_secret),
    ),
}

PII_TYPES = tuple(_RULES)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    types_by_anchor = defaultdict(list)
    for pii_type, (anchors, _) in _RULES.items():
        for anchor in anchors:
            for variant in {
                anchor,
                anchor.capitalize(),
                anchor.title(),
                anchor.upper(),
            }:
                types_by_anchor[variant].append(pii_type)
    automaton = ahocorasick.Automaton()
    for variant, pii_types in types_by_anchor.items():
        automaton.add_word(variant, (len(variant), pii_types))
    automaton.make_automaton()
    return automaton
