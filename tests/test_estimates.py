"""Tests that approximate queries match exact results within their error bounds."""

import bisect
import math

from stallbook.operators import delivery, retention, rfm
from stallbook.plain_sql import load_exact_sql
from tests.compare import assert_same_rows, collect_by_key, run_query


def test_buyer_estimates_are_within_five_percent(spark, any_data):
    exact_rows = run_query(any_data, load_exact_sql("unique_buyers"))
    estimates = retention.approx_unique_buyers(spark, any_data)
    estimates = collect_by_key(estimates, "scope", "customer_state", "order_month")

    assert estimates.keys() == {row[:3] for row in exact_rows}
    for *key, order_count, buyer_count in exact_rows:
        assert estimates[tuple(key)].total_orders == order_count
        assert abs(estimates[tuple(key)].approx_buyers - buyer_count) <= max(
            2, 0.05 * buyer_count
        )


def test_stored_sketches_merge_without_double_counting_buyers(
    spark, messy_data, output
):
    retention.buyer_sketches(spark, messy_data).write.parquet(output)
    sketches_df = spark.read.parquet(output)

    baseline_df, merged_df = map(
        retention.estimate_buyers, (sketches_df, sketches_df.union(sketches_df))
    )

    assert_same_rows(
        merged_df.drop("total_orders").collect(),
        baseline_df.drop("total_orders").collect(),
    )


def test_delivery_percentile_rank_error_is_within_half_a_percent(spark, any_data):
    durations = run_query(any_data, load_exact_sql("delivery_durations"))
    estimates = collect_by_key(
        delivery.approx_delivery_percentiles(spark, any_data), "customer_state"
    )

    assert len(estimates) == len(durations)
    for state, days in durations:
        assert estimates[state].order_count == len(days)
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), estimates[state][2:], strict=True
        ):
            min_rank = max(math.floor((quantile - 0.005) * len(days)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(days)) + 1, len(days))
            assert days[min_rank - 1] - 1e-9 <= estimate <= days[max_rank - 1] + 1e-9


def test_approximate_rfm_scores_match_percentile_rank(spark, any_data):
    buyers = rfm.approx_rfm_scores(spark, any_data).collect()

    assert_same_rows(
        [row[:4] for row in buyers], run_query(any_data, load_exact_sql("dated_buyers"))
    )
    for metric_index, sign in ((1, -1), (2, 1), (3, 1)):
        values = sorted(sign * row[metric_index] for row in buyers)
        scores = sorted(
            {(sign * row[metric_index], row[metric_index + 3]) for row in buyers}
        )
        assert len(scores) == len(set(values))
        assert [score for _, score in scores] == sorted(score for _, score in scores)
        for value, score in scores:
            percentile_rank = bisect.bisect_left(values, value) / len(values)
            tolerance = 0.01 + 1 / len(values)
            assert (
                (score - 1) / 5 - tolerance <= percentile_rank < score / 5 + tolerance
            )
