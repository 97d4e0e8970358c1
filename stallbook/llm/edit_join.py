"""An exact self-join of lines by edit distance, in built-in expressions only.

Cut a line into ``max_edits + 1`` segments, and any line within ``max_edits`` contains one of them
unchanged, near the same place. So lines are indexed by length and segment, and every line probes
the few substrings that could be a segment of a line of its own length or a little shorter. Short
lines, which allow fewer edits, are cut into fewer segments.

Near copies of one line, and lines made from one template, crowd into one bucket. Its lines are first
compared with its earliest one, and two lines that both prove to be repeats never meet. If that
leaves too many lines open, the bucket is split again in two ways, neither of which loses a pair: by
the segments of what is left without its common beginning and ending, then by parts of the alphabet.

The remaining comparisons are cut into tiles of bounded size, which spreads them over tasks. Only
lines with nearly the same counts of characters become a pair whose distance is computed.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    regexp_replace,
    reverse,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from stallbook.functions.frames import union_all
from stallbook.functions.skew import hot_keys, select_hot_keys, salted_join
from stallbook.llm.edit_distance import common_prefix_length, within_edits
from stallbook.llm.storage import Store

_CHARACTERS_PER_PART = 32
_CHAR_HISTOGRAM_BINS = 32


def find_near_duplicate_lines(
    lines: DataFrame,
    max_edits: int,
    bucket_lines: int,
    store: Store,
    chars_per_edit: int = 1,
) -> DataFrame:
    """The ``place`` of each line that is near one in an earlier place, at least once.

    Near is within one edit per ``chars_per_edit`` of the longer line, and ``max_edits`` at most.
    ``lines`` is a stored table in which ``line``, ``place`` and ``line_id`` are unique, never null.
    A bucket is crowded beyond ``bucket_lines`` indexed lines.
    """
    if max_edits == 0:
        return lines.select("place").limit(0)
    hits = _find_bucket_collisions(
        _block_by_allowed_edits(lines, max_edits, chars_per_edit), store
    )
    involved = store(
        lines.join(hits.hint("shuffle_hash"), "line_id", "left_semi"), "near-lines"
    )
    texts = involved.select("line_id", "line")
    described = involved.join(
        store(_build_char_histograms(texts), "character-counts"), "line_id"
    )
    described = described.select("line_id", struct("*").alias("row"))

    known = involved.select("line_id", "place").limit(0)
    roomy, thinned = [], []
    for split in (_block_by_core_segments, _block_by_alphabet_parts, None):
        roomy.append(hits.where(col("size") <= bucket_lines))
        crowded = hits.where(col("size") > bucket_lines)
        if crowded.isEmpty():
            break
        found = _find_duplicates_of_earliest(
            crowded, known, described, max_edits, chars_per_edit, store
        )
        known = store(known.union(found), "known-repeats")
        if (
            split
            and not (
                unruly := _find_unresolved_buckets(crowded, known, bucket_lines, store)
            ).isEmpty()
        ):
            thinned.append(_join_buckets(crowded, unruly, "left_anti"))
            members = _join_buckets(crowded, unruly, "left_semi").join(texts, "line_id")
            hits = _find_bucket_collisions(
                split(store(members, "crowded-lines"), max_edits, store), store
            )
        else:
            thinned.append(crowded)
            break

    entries = union_all(roomy).withColumn("probing", lit(True))
    if thinned:
        entries = entries.unionByName(
            store(_isolate_known_duplicates(union_all(thinned), known, store), "open")
        )
    members = entries.join(described, "line_id")
    found = _find_duplicates_in_tiles(members, max_edits, chars_per_edit, bucket_lines)
    return found.union(known.select("place"))


def _find_duplicates_of_earliest(
    hits: DataFrame,
    known: DataFrame,
    described: DataFrame,
    max_edits: int,
    chars_per_edit: int,
    store: Store,
) -> DataFrame:
    """(line_id, place) of the lines not yet ``known`` that repeat the earliest one of a bucket."""
    members = hits.join(described.select("line_id", "row.place"), "line_id")
    earliest = members.groupBy("key").agg(
        min_by("line_id", "place").alias("earliest"), F.count("*").alias("size")
    )
    undecided = hits.select("key", "line_id").join(known, "line_id", "left_anti")
    pairs = _join_buckets(undecided, store(earliest, "earliest-lines")).where(
        "line_id != earliest"
    )
    pairs = store(pairs.select("line_id", "earliest").distinct(), "earliest-pairs")
    candidates = salted_join(
        pairs.join(described.toDF("line_id", "one"), "line_id"),
        described.toDF("earliest", "other"),
        "earliest",
        hot_keys(pairs, "earliest"),
        spread_by=["line_id"],
    )
    repeats = _verify_candidates(candidates, max_edits, chars_per_edit)
    return repeats.select("line_id", "one.place").distinct()


def _find_unresolved_buckets(
    hits: DataFrame, known: DataFrame, limit: int, store: Store
) -> DataFrame:
    """(key, size) of the buckets in which over ``limit`` lines are not ``known`` to be repeats."""
    buckets = hits.join(known, "line_id", "left").groupBy("key")
    counts = buckets.agg(
        F.count("*").alias("size"), count_if(isnull("place")).alias("open")
    )
    return store(counts.where(col("open") > limit).drop("open"), "unruly-buckets")


def _isolate_known_duplicates(
    hits: DataFrame, known: DataFrame, store: Store
) -> DataFrame:
    """Index each bucket's ``known`` repeats on their own, where no other known repeat is probing.

    A pair only tells that its later line is a repeat, so two known repeats have nothing to add.
    """
    flags = known.select("line_id", lit(True).alias("known"))
    entries = hits.drop("size").join(flags, "line_id", "left").fillna(False, "known")
    halves = entries.where("indexed").groupBy("key", col("known").alias("of_known"))
    halves = store(halves.agg(F.count("*").alias("size")), "bucket-halves")
    return _join_buckets(entries, halves).selectExpr(
        "xxhash64(key, of_known) AS key",
        "line_id",
        "indexed AND known = of_known AS indexed",
        "size",
        # Known repeats probe all other indexed lines, which need not return the visit.
        "NOT (of_known AND (known OR indexed)) AS probing",
    )


def _find_duplicates_in_tiles(
    members: DataFrame, max_edits: int, chars_per_edit: int, bucket_lines: int
) -> DataFrame:
    """The later ``place`` wherever a probing line is near an indexed one."""
    tiles = ceil(col("size") / bucket_lines)
    indexed = members.where("indexed").select(
        "key", pmod(xxhash64("line_id"), tiles).alias("tile"), col("row").alias("one")
    )
    probes = members.where("probing").select(
        "key",
        explode(sequence(lit(0), tiles - 1)).alias("tile"),
        col("row").alias("other"),
        "indexed",
    )
    one = col("one.line_id")
    other = col("other.line_id")
    due = when(col("indexed"), one < other).otherwise(one != other)
    candidates = probes.join(indexed, ["key", "tile"]).where(due).select("one", "other")
    later = greatest("one.place", "other.place").alias("place")
    return _verify_candidates(candidates, max_edits, chars_per_edit).select(later)


def _allowed_edits(length: Column, max_edits: int, chars_per_edit: int) -> Column:
    return least(floor(length / chars_per_edit), lit(max_edits)).cast("int")


def _verify_candidates(
    candidates: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """The rows whose lines ``one`` and ``other`` are within the edits that the longer allows."""
    # An edit changes at most two counts, by one each.
    changes = (
        f"abs(one.counts[{kind}] - other.counts[{kind}])"
        for kind in range(_CHAR_HISTOGRAM_BINS)
    )
    alike = candidates.where(expr(" + ".join(changes)) <= 2 * max_edits)
    one = col("one.line")
    other = col("other.line")
    allowed = _allowed_edits(
        greatest(F.length(one), F.length(other)), max_edits, chars_per_edit
    )
    return alike.where(within_edits(one, other, max_edits, allowed))


def _join_buckets(
    entries: DataFrame, buckets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, spreading those stored ``buckets`` whose ``size`` is too much for a task."""
    hot = select_hot_keys(buckets, "key", "size")
    lookup = buckets.hint("shuffle_hash")
    return salted_join(entries, lookup, "key", hot, how, spread_by=["line_id"])


def _build_char_histograms(texts: DataFrame) -> DataFrame:
    """Per line, how many of its code points leave each remainder."""
    characters = texts.select(
        "line_id", explode(F.split("line", "")).alias("character")
    )
    kinds = characters.select(
        "line_id", (F.ascii("character") % _CHAR_HISTOGRAM_BINS).alias("kind")
    )
    counts = (
        count_if(col("kind") == kind).cast("int")
        for kind in range(_CHAR_HISTOGRAM_BINS)
    )
    return kinds.groupBy("line_id").agg(array(*counts).alias("counts"))


def _find_bucket_collisions(entries: DataFrame, store: Store) -> DataFrame:
    """The entries of the buckets in which an indexed line meets another, with their ``size``."""
    sizes = (
        entries.where("indexed")
        .groupBy("key")
        .agg(F.count("*").alias("size"), F.min("line_id").alias("first"))
    )
    sized = _join_buckets(entries, store(sizes, "bucket-sizes"))
    met = store(sized.where("size > 1 OR line_id != first"), "bucket-hits")
    # A line that is indexed alone matters only if it was probed, which its probes tell.
    probed = met.where("size = 1").withColumns(
        {"line_id": col("first"), "indexed": lit(True)}
    )
    return met.union(probed.distinct()).drop("first")


def _block_by_allowed_edits(
    lines: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """For each number of edits, segment the lines that allow it and the shorter ones they reach."""

    def entries(edits: int) -> DataFrame:
        own, reaching = (
            _allowed_edits(F.length("line") + extra, max_edits, chars_per_edit)
            for extra in (0, edits)
        )
        members = lines.where((own <= edits) & (reaching >= edits))
        return _block_by_segments(members, lit(edits), col("line"), edits)

    return union_all([entries(edits) for edits in range(1, max_edits + 1)])


def _block_by_segments(
    rows: DataFrame, bucket: Column, text: Column, max_edits: int
) -> DataFrame:
    """(key, line_id, indexed) for each line's own segments and for the substrings it probes.

    Some unchanged segment has at most as many edits before it as segments, and likewise after it.
    That limits how far it can have moved from either end of the line.
    """
    rows = rows.select("line_id", bucket.alias("bucket"), text.alias("text"))
    rows = rows.withColumn("length", F.length("text").cast("long"))

    def key(shortfall: int, segment: int, shift: int) -> Column:
        length = col("length") - shortfall
        start, end = (
            (length * (segment + side) / (max_edits + 1)).cast("int") for side in (0, 1)
        )
        piece = substring("text", start + shift + 1, end - start)
        return xxhash64("bucket", length, lit(segment), piece)

    def entries(keys: list[Column], indexed: bool) -> DataFrame:
        each = explode(array(*keys).cast("array<long>")).alias("key")
        return rows.select(each, "line_id", lit(indexed).alias("indexed"))

    probes = [
        key(shortfall, segment, shift)
        for shortfall in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - shortfall) <= max_edits - segment and (shortfall or shift)
    ]
    own = [key(0, segment, 0) for segment in range(max_edits + 1)]
    return entries(own, True).union(entries(probes, False))


def _block_by_core_segments(
    members: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Segment what differs within each bucket. Its extreme lines share what all its lines share."""
    line = col("line")
    extremes = members.groupBy("key").agg(
        F.min(line).alias("first"),
        F.max(line).alias("last"),
        F.min(reverse(line)).alias("first_reversed"),
        F.max(reverse(line)).alias("last_reversed"),
        F.min(F.length(line)).alias("shortest"),
        F.count("*").alias("size"),
    )
    head = common_prefix_length(col("first"), col("last"))
    tail = common_prefix_length(col("first_reversed"), col("last_reversed"))
    affixes = extremes.withColumn("head", head).select(
        "key", "size", "head", least(tail, col("shortest") - col("head")).alias("tail")
    )
    core = substring(line, col("head") + 1, F.length(line) - col("head") - col("tail"))
    members = _join_buckets(members.drop("size"), store(affixes, "affixes"))
    return _block_by_segments(members, col("key"), core, max_edits)


def _block_by_alphabet_parts(
    members: DataFrame, max_edits: int, _store: Store
) -> DataFrame:
    """Split each bucket by its lines' characters from two parts of the alphabet, for any two parts.

    An edit touches at most two of the ``2 * max_edits + 2`` parts, so two parts stay unchanged.
    """

    def signature(part: list[str]) -> Column:
        others = (
            "[^" + "".join(rf"\x{{{ord(character):x}}}" for character in part) + "]+"
        )
        return xxhash64(regexp_replace("line", others, "") if part else lit(""))

    parts = _partition_alphabet(members, 2 * max_edits + 2)
    signed = members.withColumn("parts", array(*map(signature, parts)))
    keys = (
        xxhash64("key", lit(number), col("parts")[one], col("parts")[other])
        for number, (one, other) in enumerate(combinations(range(len(parts)), 2))
    )
    each = explode(array(*keys)).alias("key")
    return signed.select(each, "line_id", "indexed")


def _partition_alphabet(texts: DataFrame, count: int) -> list[list[str]]:
    """The commonest characters in parts of even weight. Any disjoint parts give the same pairs."""
    characters = texts.select(explode(F.split("line", "")).alias("character"))
    counts = characters.groupBy("character").count().orderBy(desc("count"), "character")
    weights = [0] * count
    parts = [[] for _ in range(count)]
    for character, weight in dict(counts.take(count * _CHARACTERS_PER_PART)).items():
        if character.strip():
            lightest = weights.index(min(weights))
            weights[lightest] += weight
            parts[lightest].append(character)
    return parts
