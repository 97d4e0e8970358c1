"""Hand-computed cases for the rules that are easy to get wrong."""

from datetime import date, datetime

import pytest

from stallbook import Tables
from stallbook.operators import (
    categories,
    delivery,
    freight,
    geography,
    orders,
    profiling,
    retention,
    reviews,
    rfm,
    sales,
    sellers,
)
from stallbook.schema import TABLES
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_single_row,
    read_stored_rows,
)
from tests.market import DAY, SECOND


def test_payments_fan_out_per_item_unless_corrected(spark, market):
    market.order("o", payments=(60, 40), items=[(10, 5)] * 3)
    folder = market.write()

    assert collect_single_row(sales.report_monthly_gmv(spark, folder))[1:] == (
        1,
        300,
        50,
        30,
    )
    assert collect_single_row(sales.report_monthly_gmv(spark, folder, fanout=False))[
        1:
    ] == (1, 100, 50, 15)
    assert collect_single_row(sales.gmv_reconciliation(spark, folder))[1:] == (
        1,
        100,
        300,
        0,
        200,
    )


def test_items_fan_out_per_review_unless_corrected(spark, market):
    market.order("o", items=[(80, 0)], scores=(4, 5))
    folder = market.write()

    assert collect_single_row(categories.report_category_revenue(spark, folder)) == (
        "toys",
        1,
        160,
        80,
        4.5,
    )
    assert (
        collect_single_row(
            categories.top_categories(spark, folder, fanout=False)
        ).gross_revenue
        == 80
    )
    tables = Tables.from_folder(spark, folder)
    seller = collect_single_row(
        sellers.aggregate_seller_totals(tables, 1, known_customers=False)
    )
    assert (seller.gross_revenue, seller.review_count, seller.review_rate_pct) == (
        160,
        2,
        200,
    )


def test_geo_orders_fans_out_payments_per_review_and_geolocation_unless_corrected(
    spark, market
):
    market.order("mapped", payments=(100,), scores=(1, 2))
    market.order(
        "unmapped", payments=(100,), scores=(1, 2), state="ZZ", zip_prefix="99999"
    )
    for lat in (-1, -2, -6):
        market.add("geolocation", "01000", lat, -40)
    folder = market.write()

    states = collect_by_key(geography.geo_orders(spark, folder), "customer_state")
    assert (states["AA"].total_gmv, states["AA"].state_lat) == (600, -3)
    assert (states["ZZ"].total_gmv, states["ZZ"].state_lat) == (200, None)
    corrected = collect_by_key(
        geography.geo_orders_corrected(spark, folder), "customer_state"
    )
    assert corrected["AA"][1:3] == (1, 100)


def test_fanout_weights_beyond_64_bits_stay_exact(spark, market):
    market.order("o", payments=(99_999_999.99,), scores=(3,), delay=2 * DAY)
    market.add("geolocation", "01000", -10, -20)
    num_copies = 3_000_000
    tables = Tables.from_folder(spark, market.write())
    replicated_tables = {
        name: tables[name].selectExpr(
            "*", f"explode(sequence(1, {num_copies})) AS copy"
        )
        for name in ("order_payments", "order_reviews", "geolocation")
    }

    state_rows = geography.geo_orders(
        spark, tables.replace(**replicated_tables)
    ).collect()

    gmv = 99_999_999.99 * num_copies**3
    assert_same_rows(
        state_rows, [("AA", 1, gmv, 99_999_999.99, 3.0, 2.0, -10.0, -20.0)]
    )


def test_delivery_analysis_counts_items_and_report_counts_orders(spark, market):
    market.order("o", items=[(1, 1)] * 3, delay=3 * DAY)
    folder = market.write()

    analysis = collect_single_row(
        delivery.delivery_by_state(spark, folder, severe_days=2)
    )
    assert (analysis.total_delivered, analysis.severely_late_orders) == (3, 3)
    assert collect_single_row(delivery.report_delivery_by_state(spark, folder)) == (
        "AA",
        1,
        13,
        3,
        0,
    )


def test_growth_skips_missing_months_and_freight_is_rounded_twice(spark, market):
    for month, amount in ((1, 1000), (3, 1500), (4, 500)):
        purchased_at = datetime(2018, month, 9)
        market.order(
            f"o{month}", purchased=purchased_at, payments=(amount,), items=[(1, 124.49)]
        )

    trend = sales.monthly_gmv_trend(spark, market.write()).collect()

    assert [row.mom_growth_pct for row in trend] == [None, 50, -66.7]
    assert [row.rolling_3m_avg_gmv for row in trend] == [1000, 1250, 1000]
    assert trend[0].freight_pct == 12.5


def test_rfm_variants_score_best_buyer_differently(spark, market):
    for rank in range(1, 6):
        for i in range(rank):
            purchased_at = datetime(2018, 10, 11 + rank, 23, 59)
            market.order(f"o{rank}-{i}", person=f"u{rank}", purchased=purchased_at)
    folder = market.write()

    best_buyer = collect_by_key(rfm.rfm_scores(spark, folder), "customer_unique_id")[
        "u5"
    ]
    assert best_buyer[1:] == (1, 5, 55, 1, 5, 5, 3.67, "At Risk")
    corrected = rfm.rfm_scores(
        spark, folder, high_is_best=True, as_of=date(2018, 10, 26)
    ).first()
    assert corrected == ("u5", 10, 5, 55, 5, 5, 5, 5, "Champions")
    for report in (rfm.report_rfm_segments, rfm.report_rfm_segments_by_day):
        assert report(spark, folder).first()[:2] == ("Churned", 2)
        assert report(spark, folder, high_is_best=True).first()[:2] == ("Champions", 2)


def test_unreviewed_seller_is_in_top_quality_quartile(spark, market):
    for seller, scores in (("a", (5,)), ("b", (1,)), ("c", ()), ("d", (3,))):
        market.order(f"o{seller}", seller=seller, scores=scores)

    metrics_df = sellers.seller_metrics(spark, market.write(), min_orders=1)

    quartiles = metrics_df.select(
        "seller_id", "revenue_quartile", "quality_quartile"
    ).collect()
    assert_same_rows(quartiles, [("a", 1, 2), ("b", 2, 4), ("c", 3, 1), ("d", 4, 3)])


def test_sellers_exactly_at_both_means_are_rising_stars(spark, market):
    for seller in "abc":
        market.order(f"o{seller}", seller=seller, items=[(0.1, 0)], scores=(4, 4, 5))
    quadrants = sellers.seller_quadrants(spark, market.write(), min_orders=1).collect()
    assert [row.quadrant for row in quadrants] == ["Rising Star"] * 3


def test_delay_buckets_have_second_precision_and_differ_on_null_estimates(
    spark, market
):
    for days in (0, 3, 7):
        market.order(f"at{days}", delay=days * DAY, scores=(5,))
        market.order(f"past{days}", delay=days * DAY + SECOND, scores=(1,))
    market.order("no estimate", scores=(1,))
    market.rows["order_headers"][-1] = market.rows["order_headers"][-1][:-1]
    folder = market.write()

    report = reviews.report_review_by_delay(spark, folder).collect()
    assert [row.order_count for row in report] == [1, 2, 2, 2]
    analysis_df = reviews.review_by_delay(
        spark, folder, edges=(7,), labels=("fair", "poor")
    )
    assert [row[:4] for row in analysis_df.collect()] == [
        ("fair", 5, 3.4, 0.4),
        ("poor", 1, 1, -2),
    ]


def test_orders_full_derives_columns_for_single_order(spark, market):
    sunday = datetime(2018, 10, 14, 7)
    items = [(10, 5), (100, 10), (0, 7)]
    market.order(
        "o", status="shipped", purchased=sunday, delay=None, items=items, scores=(4, 5)
    )
    for payment_seq in (2, 3):
        market.add("order_payments", "o", payment_seq, "voucher", None, 1)

    order = collect_single_row(orders.orders_full(spark, market.write()))

    assert (order.order_day_of_week, order.order_week) == (0, date(2018, 10, 8))
    assert (order.payment_type, order.freight_pct) == ("credit_card, voucher", 20)
    assert (order.delivery_status, order.review_score, order.review_label) == (
        "Late",
        4.5,
        None,
    )


def test_freight_burden_is_mean_of_ratios_and_bands_exclude_lower_bound(spark, market):
    market.order("high", state="HI", items=[(10, 5), (100, 10), (0, 7)])
    market.order("quarter", state="QU", items=[(3, 2), (6, 1), (6, 1), (1, 0)])
    market.order("fifteen", state="FI", items=[(10, 1), (10, 2)])

    states = freight.freight_burden_by_state(spark, market.write()).collect()

    assert [
        (row.freight_pct_of_price, row.freight_efficiency.split()[0]) for row in states
    ] == [
        (30, "High"),
        (25, "Moderate"),
        (15, "Efficient"),
    ]


def test_distance_handles_identical_antipodal_and_missing_locations(spark, market):
    market.order("next door", zip_prefix="02000")
    market.order("far", zip_prefix="03000")
    market.order("nowhere", zip_prefix=None)
    market.add("geolocation", "02000", 12, -30)
    market.add("geolocation", "03000", -12, 150)

    bands = collect_by_key(
        freight.freight_by_distance(spark, market.write()), "band_start_km"
    )

    assert (bands[0].avg_distance_km, bands[None].avg_distance_km) == (0, None)
    assert bands[20_000].avg_distance_km == pytest.approx(20_015.087)


def test_trend_and_correlation_handle_zero_variance(spark, market):
    market.order("early", state="AA", delay=-DAY, scores=(4, 4))
    market.order("late", state="BB", delay=DAY, scores=(4,))
    folder = market.write()

    assert collect_single_row(reviews.delay_review_trend(spark, folder)) == (2, 0, 4, 1)
    correlations = reviews.delay_review_correlation(spark, folder).collect()
    assert [row.correlation for row in correlations] == [None] * 3


def test_retention_without_buyers_returns_null_metrics(spark, empty_data):
    assert collect_single_row(retention.repeat_purchase_rate(spark, empty_data)) == (
        0,
        *[None] * 5,
    )


@pytest.mark.parametrize("data", ["messy_data", "empty_data"])
def test_heatmap_matches_route_delay_matrix(spark, request, data):
    folder = request.getfixturevalue(data)
    heatmap_df = delivery.route_delay_heatmap(spark, folder)

    cells = [
        (row.seller_state, None if state == delivery.UNKNOWN_STATE else state, delay)
        for row in heatmap_df.collect()
        for state, delay in zip(heatmap_df.columns[1:], row[1:])
        if delay is not None
    ]
    routes_df = delivery.route_delay_matrix(spark, folder).dropna(
        subset="avg_delay_days"
    )
    assert_same_rows(cells, routes_df.collect())


@pytest.mark.parametrize("data", ["messy_data", "empty_data"])
def test_null_profile_covers_every_column(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = []
    for name, spec in TABLES.items():
        rows = read_stored_rows(folder, name)
        for index, field in enumerate(spec.fields):
            null_count = sum(row[index] is None for row in rows)
            pct = round(100 * null_count / max(len(rows), 1), 2)
            expected.append(
                (name, field.name, index + 1, field.type, null_count, pct, len(rows))
            )
    assert_same_rows(profiling.null_profile(spark, folder).collect(), expected)


def test_null_percentages_round_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "nullif(id, 0) AS `it's.odd`", "if(id < 3, NULL, 1) AS b"
    )
    profile_df = profiling.profile_nulls(df).select("column_name", "null_pct")
    assert profile_df.collect() == [("it's.odd", 0.12), ("b", 0.38)]
