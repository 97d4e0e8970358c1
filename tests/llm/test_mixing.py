import random
from collections import Counter

import pytest

from stallbook.llm import mixing
from stallbook.llm.mixing import assign_cyclic_weights, plan_mix, repeat_documents
from tests.llm.corpus import make_documents_df


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of 1,500 words, "B" is capped first and "a" after redistribution; the other two share 1,280.
    sizes = {"B": 10, "a": 100, "é": 440, None: 450}
    sources = [source for source, size in sizes.items() for _ in range(size // 2)]
    docs = make_documents_df(
        spark, [(n, "two words", None, source) for n, source in enumerate(sources)]
    )

    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)))

    targets = {"B": 20, "a": 200, "é": 512, None: 768}
    totals = mix_plan.groupBy("source", "source_size", "target").sum("taken").collect()
    assert set(totals) == {
        (name, sizes[name], target, target) for name, target in targets.items()
    }
    assert (
        repeat_documents(mix_plan).select("doc_id", "epoch").distinct().count() == 750
    )


def test_sampling_is_near_target_uniform_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_SHELF_LOTS", 4)
    rng = random.Random(0)
    rows = [(n, "w " * int(rng.paretovariate(1)), None, "web") for n in range(4_000)]
    docs = make_documents_df(spark, rows)
    weights = assign_cyclic_weights(docs, [1])

    plan_rows = sorted(plan_mix(docs, weights, share=1.4).collect())

    assert (
        abs(sum(row.taken for row in plan_rows) - plan_rows[0].target)
        < plan_rows[0].target / 100
    )
    assert Counter(row.copies for row in plan_rows).keys() == {1, 2}
    first_half_copies, second_half_copies = (
        sum(row.copies for row in half)
        for half in (plan_rows[:2_000], plan_rows[2_000:])
    )
    assert abs(first_half_copies - second_half_copies) < 120
    assert (
        sorted(plan_mix(docs.repartition(7), weights, share=1.4).collect()) == plan_rows
    )


def test_sources_without_positive_weight_get_zero_target_and_others_are_capped(spark):
    docs = make_documents_df(
        spark, [(n, "a b c", None, source) for n, source in enumerate("xyz")]
    )
    weights = spark.sql(
        "FROM VALUES ('x', 1), ('y', -1), ('absent', 5) weights(source, weight)"
    )
    plan_rows = sorted(plan_mix(docs, weights).collect())
    assert [(row.target, row.copies) for row in plan_rows] == [(6, 2), (0, 0), (0, 0)]
