"""Mix sources to target weights using capped water-filling."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stallbook.functions.frames import unique_column_name
from stallbook.functions.skew import is_small, select_hot_keys, salted_join
from stallbook.llm.documents import bind, with_struct_fields, word_count
from stallbook.llm.storage import Store, scratch_tables, stored
from stallbook.llm.workers import ship_package

# Each source is hashed into buckets (the "lot" column), which form bucket groups ("shelf"). These
# set the approximate documents per bucket and the maximum buckets per group. No task processes
# more of a source than one bucket or one list of totals.
_DOCS_PER_BUCKET = 128
_SHELF_LOTS = 16_384


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin in code point order, nulls last.

    Sources are numbered within range partitions, so only partition counts need a global window.
    """
    partitioned = (
        docs.select("source").distinct().repartitionByRange(asc_nulls_last("source"))
    )
    sources = stored(
        partitioned.withColumn("range", spark_partition_id()), "source-ranges"
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = sources.groupBy("range").count().select("range", offset.alias("before"))
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy(asc_nulls_last("source"))
    )
    position = col("before") + row_number - 1
    weight = lit([float(weight) for weight in cycle])[position % len(cycle)]
    return sources.join(offsets, "range").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, the number of times each document is sampled, and supporting statistics.

    A budget of ``share`` times the total word count is allocated by ``weights`` (source, weight).
    Each source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess
    is redistributed to the other sources by weight. Every document is included once per full
    epoch. Seeded sampling fills the final partial epoch to within half a document. ``taken`` is
    ``copies`` times the document's ``size`` in words.

    Null is treated as a regular source, and sources without a positive weight are not sampled.
    Null text has size 0. Duplicate rows all count and are sampled together. Empty input returns
    an empty result.
    """
    ship_package(docs.sparkSession)
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    source = _source_key().alias("source")
    doc_sizes = docs.select(
        source, sample_hash.alias("draw"), word_count().alias("size")
    )
    with scratch_tables() as store:
        sizes = store(doc_sizes, "sizes")
        totals = sizes.groupBy("source").agg(
            count("*").alias("documents"),
            F.sum("size").alias("source_size"),
            ceil(count("*") / _DOCS_PER_BUCKET).alias("lots"),
        )
        source_weights = weights.groupBy(source).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted = totals.join(source_weights, "source", "left")
        sources = store(
            weighted.withColumn("weight", greatest("weight", lit(0.0))), "sources"
        )
        hot_keys = select_hot_keys(sources, "source", "documents")
        targets = sources.withColumn("target", _water_fill(sources, share, max_epochs))
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = targets.withColumn("epochs", epochs)
        cutoff_buckets = _fill_last_epoch(sizes, targets, hot_keys, store)
        plans = stored(targets.join(cutoff_buckets, "source", "left"), "mix")

    plan_col = unique_column_name(docs, "plan")
    join_key = unique_column_name(docs, "source_key")
    plan = col(plan_col)
    plan_lookup = plans.select(
        col("source").alias(join_key), struct("*").alias(plan_col)
    )
    keyed_docs = docs.withColumn(join_key, _source_key())
    if is_small(plans):
        planned_docs = keyed_docs.join(broadcast(plan_lookup), join_key, "left")
    else:
        planned_docs = salted_join(
            keyed_docs, plan_lookup, join_key, hot_keys, "left", spread_by=["doc_id"]
        )
    is_sampled = (pmod(sample_hash, plan["lots"]) < plan["lot"]) | array_contains(
        plan["draws"], sample_hash
    )
    copies = plan["epochs"] + when(is_sampled, 1).otherwise(0)

    def build_mix_stats(size: Column) -> Column:
        return struct(
            size.alias("size"),
            plan["source_size"].alias("source_size"),
            plan["target"].alias("target"),
            (copies * size).alias("taken"),
            copies.alias("copies"),
        )

    return with_struct_fields(planned_docs, bind(word_count(), build_mix_stats)).drop(
        plan_col, join_key
    )


def repeat_documents(planned_docs: DataFrame) -> DataFrame:
    """Explode each planned row into ``copies`` rows, numbered by ``epoch`` starting at 1."""
    epochs = explode(sequence(lit(1), col("copies").cast("int")))
    return planned_docs.where(col("copies") > 0).withColumn("epoch", epochs)


def _water_fill(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute targets by raising the words per unit of weight until no more sources are capped."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap < level * weight
        remaining_budget, uncapped_weight = sources.agg(
            share * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return least(cap, level * weight)
        level = remaining_budget / uncapped_weight


def _fill_last_epoch(
    sizes: DataFrame, targets: DataFrame, hot: list, store: Store
) -> DataFrame:
    """Return the bucket (``lot``) where each source hits its target and its sampled ``draws``."""
    remaining_budget = col("target") - col("epochs") * col("source_size")
    partial_epochs = targets.select(
        "source", "lots", remaining_budget.alias("room")
    ).where(col("room") > 0)
    bucketed = salted_join(
        sizes, partial_epochs.drop("room"), "source", hot, spread_by=["draw"]
    )
    bucketed = bucketed.withColumn("lot", pmod("draw", "lots"))
    bucket_group = floor(col("lot") / _SHELF_LOTS).alias("shelf")
    bucket_sizes = store(
        bucketed.groupBy("source", bucket_group, "lot").agg(
            F.sum("size").alias("size")
        ),
        "lots",
    )

    group_sizes = bucket_sizes.groupBy("source", "shelf").agg(
        F.sum("size").alias("size")
    )
    cutoff_groups = _find_budget_cutoff(
        group_sizes.join(partial_epochs, "source"), "shelf"
    )
    cutoff_buckets = _find_budget_cutoff(
        bucket_sizes.join(cutoff_groups, ["source", "shelf"]), "lot"
    )
    candidates = bucketed.join(store(cutoff_buckets, "last-lots"), ["source", "lot"])
    schema = candidates.select(
        "source", "lot", array("draw").alias("draws")
    ).schema.toNullable()
    return candidates.groupBy("source").applyInArrow(_fill_from_bucket, schema)


def _find_budget_cutoff(totals: DataFrame, order_col: str) -> DataFrame:
    """Return the first ``order_col`` to exhaust each source's budget and the ``room`` before it."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    budgets = totals.withColumn("room", col("room") - preceding_size)
    return budgets.where("room > 0 AND room <= size").select(
        "source", order_col, "room"
    )


def _fill_from_bucket(lot: pa.Table) -> pa.Table:
    """Fill the budget greedily in hash order, adding the smallest skipped item if it gets closer."""
    remaining_budget = lot["room"][0].as_py()
    sizes = lot.group_by("draw").aggregate([("size", "sum")]).sort_by("draw")
    selected, skipped = [], []
    for sample_hash, size in zip(
        sizes["draw"].to_pylist(), sizes["size_sum"].to_pylist()
    ):
        if size <= remaining_budget:
            selected.append(sample_hash)
            remaining_budget -= size
        else:
            skipped.append((size, sample_hash))
    if skipped and min(skipped)[0] < 2 * remaining_budget:
        selected.append(min(skipped)[1])
    selected_hashes = pa.array([selected], pa.list_(pa.int64()))
    return (
        lot.select(["source", "lot"])
        .slice(0, 1)
        .append_column("draws", selected_hashes)
    )


def _source_key() -> Column:
    """Build a null-safe join key: empty for a null source, otherwise prefixed with "="."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))
