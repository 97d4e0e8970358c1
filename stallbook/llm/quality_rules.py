"""Quality without labels: rules vote, and their agreement shows how far each can be trusted.

Texts are measured and judged with built-in expressions only. Expectation-maximisation runs on the
counts of the vote patterns of all documents, of which there are at most 3 to the number of rules.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from stallbook.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    attach,
    bind,
    document_key,
    text_or_empty,
)
from stallbook.llm.storage import stored

BAD, ABSTAIN, GOOD = -1, 0, 1

# Per rule and vote: the chance of that vote for a good document, and for a bad one.
VoteProbabilities = list[dict[int, tuple[float, float]]]

_WINDOW_WORDS = 8
_MAX_ITERATIONS = 200

# The belief before seeing data, as chances like those above: a rule hardly ever objects to a good
# document, but may well miss a bad one. It weighs as much as this share of each class.
_PRIOR = {BAD: (0.002, 0.3), ABSTAIN: (0.198, 0.2), GOOD: (0.8, 0.5)}
_PRIOR_WEIGHT = 0.1

_BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_by_rules(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add measures of the whole text, the posterior ``quality_probability`` and a verdict.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters and markup symbols.
    ``n_dup_lines`` counts non-blank lines equal to an earlier one, and ``n_repeat_words`` the words
    in 8-word windows that occur twice. ``base_failed`` marks texts of under 20 words or with over
    30% repeated words. Any other is ``kept`` if its probability is at least ``threshold``.

    A null text is empty: all measures are 0 and it fails. A repeated row counts once in the
    estimate, and each copy gets the result. No rows give no rows.
    """
    measures = stored(
        _compute_metrics(docs).dropDuplicates(DOC_KEY_COLUMNS), "text-measures"
    )
    tallies = measures.groupBy(
        array(*_build_rule_votes().values()).alias("votes")
    ).count()
    patterns = {tuple(pattern): count for pattern, count in tallies.collect()}
    good_share, chances = estimate_vote_probabilities(
        patterns, len(_build_rule_votes())
    )

    log_odds = lit(_logit(good_share))
    for vote, rule in zip(_build_rule_votes().values(), chances):
        evidence = (
            math.log(rule[cast][0] / rule[cast][1]) for cast in (BAD, ABSTAIN, GOOD)
        )
        log_odds += array(*map(lit, evidence))[vote - BAD]
    probability = 1 / (1 + exp(-log_odds))
    failed = (col("n_words") < 20) | (100 * col("n_repeat_words") > 30 * col("n_words"))
    verdicts = measures.select(
        *DOC_KEY_COLUMNS,
        *_BASE_METRICS,
        failed.alias("base_failed"),
        (~failed & (probability >= threshold)).alias("kept"),
        probability.alias("quality_probability"),
    )
    return attach(docs, verdicts, lambda verdict: verdict.dropFields(*DOC_KEY_COLUMNS))


def estimate_vote_probabilities(
    patterns: Mapping[tuple[int, ...], int], rules: int
) -> tuple[float, VoteProbabilities]:
    """The share of good documents and each rule's accuracy, from counts of vote patterns.

    Rules are taken to vote independently, given the true quality.
    """
    counted = sorted(patterns.items())
    good_share, chances = 0.5, [_PRIOR] * rules
    for _ in range(_MAX_ITERATIONS):
        beliefs = [_posterior(pattern, good_share, chances) for pattern, _ in counted]
        good = [
            (pattern, count * belief)
            for (pattern, count), belief in zip(counted, beliefs)
        ]
        bad = [(pattern, patterns[pattern] - count) for pattern, count in good]
        chances = [
            {
                vote: (
                    _smoothed_probability(good, rule, vote, prior[0]),
                    _smoothed_probability(bad, rule, vote, prior[1]),
                )
                for vote, prior in _PRIOR.items()
            }
            for rule in range(rules)
        ]
        earlier = good_share
        good_share = (sum(count for _, count in good) + 1) / (
            sum(patterns.values()) + 2
        )
        if math.isclose(earlier, good_share):
            break
    return good_share, chances


def _posterior(
    pattern: tuple[int, ...], good_share: float, chances: VoteProbabilities
) -> float:
    good = good_share * math.prod(rule[vote][0] for rule, vote in zip(chances, pattern))
    bad = (1 - good_share) * math.prod(
        rule[vote][1] for rule, vote in zip(chances, pattern)
    )
    return good / (good + bad)


def _smoothed_probability(
    members: list[tuple[tuple, float]], rule: int, vote: int, prior: float
) -> float:
    total = sum(count for _, count in members)
    imagined = 1 + _PRIOR_WEIGHT * total
    seen = sum(count for pattern, count in members if pattern[rule] == vote)
    return (seen + imagined * prior) / (total + imagined)


def _logit(chance: float) -> float:
    return math.log(chance / (1 - chance))


def _build_rule_votes() -> dict[str, Column]:
    """Each rule's vote. A rule abstains between its limits, and where its ratio is undefined."""

    def vote(bad: Column, good: Column) -> Column:
        return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    def ratio(part: str, whole: str, good_up_to: float, bad_over: float) -> Column:
        share = try_divide(part, whole)
        return vote(share > bad_over, share <= good_up_to)

    words = col("n_words")
    word_length = try_divide("word_chars", words)
    variety = try_divide("n_distinct_words", sqrt(words))
    return {
        "length": vote(words < 20, words >= 50),
        "word_length": vote(~word_length.between(2.5, 12), word_length.between(3, 10)),
        "vocabulary": vote(variety < 2.5, variety >= 4),
        "symbols": ratio("n_symbols", "n_words", 0.02, 0.1),
        "non_letters": ratio("n_non_letters", "word_chars", 0.1, 0.2),
        "stray_punctuation": ratio("n_stray_marks", "n_words", 0.05, 0.2),
        "capitals": ratio("n_capitals", "word_chars", 0.1, 0.3),
        "exclamations": ratio("n_exclamations", "n_words", 0.05, 0.2),
        "stutter": ratio("n_stutters", "n_words", 0.05, 0.2),
        "repeated_lines": ratio("n_dup_lines", "n_lines", 0.1, 0.3),
        "repeated_words": ratio("n_repeat_words", "n_words", 0.1, 0.3),
    }


def _compute_metrics(docs: DataFrame) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")

    def matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    parts = docs.select(*document_key(), text_or_empty().alias("text")).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    measures = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": matches(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_stutters": size(
            F.filter(words, lambda word, at: word == get(words, at - 1))
        ),
        "n_non_letters": matches(r"[^\p{L}\s\p{M}]"),
        "n_stray_marks": matches(r"\p{Punct}(?:\p{Punct}+|(?<!\S.)(?!\S))"),
        "n_capitals": matches(r"\p{Lu}"),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
    }
    counts = (measure.cast("long").alias(name) for name, measure in measures.items())
    return parts.select(*DOC_KEY_COLUMNS, *counts)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Only texts that have one are sorted."""
    starts = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)
    windows = transform(
        starts, lambda at: concat_ws(" ", F.slice(words, at, _WINDOW_WORDS))
    )

    def covered(windows: Column) -> Column:
        numbered = transform(
            windows,
            lambda window, start: struct(window.alias("words"), start.alias("start")),
        )
        count = bind(
            bind(sort_array(numbered), _find_repeated_window_starts),
            _count_covered_words,
        )
        return when(size(array_distinct(windows)) < size(windows), count).otherwise(0)

    return when(size(words) > _WINDOW_WORDS, bind(windows, covered)).otherwise(0)


def _find_repeated_window_starts(ordered: Column) -> Column:
    def equals_neighbour(window: Column, index: Column) -> Column:
        before = get(ordered, index - 1)
        after = get(ordered, index + 1)
        return (window["words"] == before["words"]) | (
            window["words"] == after["words"]
        )

    return sort_array(F.filter(ordered, equals_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_words = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(_WINDOW_WORDS)),
    )
    return aggregate(new_words, lit(0), lambda total, count: total + count)
