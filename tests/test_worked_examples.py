"""Check queries against hand-computed results, independently of the reference SQL."""

from datetime import date, datetime

from stallbook.operators import (
    categories,
    orders,
    quality,
    retention,
    sales,
    scenarios,
    sellers,
)
from tests.compare import assert_same_rows, collect_by_key, collect_single_row
from tests.market import DAY, PURCHASE, SECOND, make_order_row


def test_tied_categories_share_rank_and_top_n_breaks_ties_by_name(spark, market):
    prices = {"star": (30, 30), "dear": (60,), "cheap": (5, 5, 5), "b": (1,), "a": (1,)}
    for category, item_prices in prices.items():
        for i, price in enumerate(item_prices):
            market.order(f"{category}{i}", category=category, items=((price, 0),))

    ranking = categories.category_revenue_ranking(
        spark, market.write(), top=4, rank_cut=2
    )

    assert ranking.collect() == [
        (
            1,
            "dear",
            1,
            1,
            60,
            43.8,
            60,
            None,
            3,
            "Premium (high revenue, lower volume)",
        ),
        (1, "star", 2, 1, 60, 43.8, 30, None, 2, "Star (high revenue + high volume)"),
        (3, "cheap", 3, 1, 15, 10.95, 5, None, 1, "Mass (high volume, lower revenue)"),
        (4, "a", 1, 1, 1, 0.73, 1, None, 3, "Long tail"),
    ]


def test_seller_segments_use_quartiles_of_all_ranked_sellers(spark, market):
    # Two sellers per quartile. "b" and "c" tie on revenue; the ID tiebreaker puts "c" in the second.
    prices_and_scores = [
        (80, 5),
        (70, 1),
        (70, 4),
        (50, 4),
        (40, None),
        (30, 2),
        (20, 3),
        (10, 3),
    ]
    for seller, (price, score) in zip("abcdefgh", prices_and_scores):
        market.order(seller, seller=seller, items=((price, 0),), scores=(score,))

    ranking = sellers.seller_ranking(spark, market.write(), min_orders=1, top=6)

    assert ranking.select("revenue_rank", "seller_id", "seller_segment").collect() == [
        (1, "a", "Champion"),
        (2, "b", "High Revenue Low Quality"),
        (2, "c", "Average"),
        (4, "d", "Average"),
        (5, "e", "Rising Star"),
        (6, "f", "At Risk"),
    ]


def test_review_join_duplicates_items_unless_corrected(spark, market):
    market.order("twice", items=((10, 2),), scores=(5, 4), payments=(5, 7))
    for i in range(4):
        market.order(f"once{i}", items=((40, 5),), payments=(45,))
    market.order("no items", items=(), payments=(100,))
    market.add("category_translation", "toys", "Toys")
    data_dir = market.write()

    category = ("Toys", "toys", 5, 1)
    assert collect_single_row(categories.category_performance(spark, data_dir)) == (
        *category,
        180,
        30,
        4,
        4.5,
        100,
    )
    corrected = collect_single_row(
        categories.category_performance_corrected(spark, data_dir)
    )
    assert corrected == (*category, 170, 34, 4.4, 4.5, 100)
    seller = collect_single_row(sellers.seller_metrics_corrected(spark, data_dir))
    assert seller[3:] == (5, 5, 170, 34, 4.5, 2, 1, 1)
    month = collect_single_row(sales.monthly_gmv_trend_corrected(spark, data_dir))
    assert month == (date(2018, 1, 1), 5, 5, 192, 32, 11.5, None, 192)


def test_quality_checks_count_each_violation_type(spark, market):
    market.order("o", scores=(0, 6, None), delay=-9 * DAY)
    market.rows["sellers"] += [("s1",), ("s1",), ("S1",), (None,), (None,)]
    market.rows["order_payments"] += [("lost", 1, "voucher", None, 1)] * 2
    market.add("order_headers", *make_order_row("stray"))
    market.add("order_reviews", "r", "stray", 3)
    data_dir = market.write()

    def collect_violations(check):
        return [row for row in check(spark, data_dir).collect() if row[-1]]

    assert_same_rows(
        collect_violations(quality.check_primary_keys),
        [
            ("sellers", "seller_id", 2, 1, 2),
            ("order_payments", "order_id,payment_sequential", 0, 1, 1),
        ],
    )
    assert_same_rows(
        collect_violations(quality.check_foreign_keys),
        [
            ("order_headers", "customer_id", "customers", 1, 1),
            ("order_payments", "order_id", "order_headers", 2, 1),
        ],
    )
    assert_same_rows(
        collect_violations(quality.check_values),
        [
            ("sellers", "seller_id", "not_null", 2),
            ("order_reviews", "review_score", "not_null", 1),
            ("order_reviews", "review_score", "range", 2),
        ],
    )
    assert collect_violations(quality.check_order_timeline) == [
        ("order_delivered_carrier_date", "order_delivered_customer_date", 2, 1)
    ]
    counts = quality.validate_row_counts(
        spark, data_dir, expected={"sellers": 6, "geolocation": 1}
    )
    assert {("sellers", 6, 6, True), ("geolocation", 1, 0, False)} <= set(
        counts.collect()
    )


def test_executive_kpis_count_each_order_with_known_customer_once(spark, market):
    market.order("punctual", payments=(10, 5), scores=(5, 5, 2), delay=0 * DAY)
    market.order("late", payments=(20,), scores=(1,), delay=SECOND)
    market.order("canceled", status="canceled", payments=(1,), delay=None)
    market.order("unpaid", payments=())
    market.add("order_headers", *make_order_row("unknown customer"))
    assert collect_single_row(orders.executive_kpis(spark, market.write())) == (
        36,
        4,
        2.5,
        50,
    )


def test_cohort_lifetime_value_is_cumulative_revenue_over_cohort_size(spark, market):
    market.order("a1", person="a", purchased=datetime(2017, 12, 31), payments=(10,))
    market.order("a2", person="a", purchased=datetime(2018, 2, 1), payments=(30,))
    market.order("b0", person="b", purchased=datetime(2017, 1, 1), status="canceled")
    market.order("b1", person="b", purchased=datetime(2017, 12, 1), payments=())
    assert sorted(retention.cohort_lifetime_value(spark, market.write()).collect()) == [
        (date(2017, 12, 1), 0, 2, 2, 100, 10, 5),
        (date(2017, 12, 1), 2, 2, 1, 50, 30, 20),
    ]


def test_shipping_sla_uses_earliest_deadline_as_inclusive_bound(spark, market):
    shipped_at = PURCHASE + 2 * DAY
    for order_id, deadline in (("met", shipped_at), ("missed", shipped_at - SECOND)):
        market.order(order_id, scores=(1, 1, 5), delay=DAY)
        market.add("order_items", order_id, 2, "p-toys", "s1", deadline, 1, 1)
    assert collect_single_row(sellers.seller_shipping_sla(spark, market.write())) == (
        "s1",
        2,
        1,
        50,
        1,
        1,
    )


def test_payment_reconciliation_flags_one_cent_discrepancy(spark, market):
    market.order("even", payments=(5, 6))
    market.order("over", payments=(11.01,))
    market.order("under", payments=(None,))
    market.order("unpaid", payments=())
    market.order("empty", items=())
    market.order("void", status="canceled", payments=())
    discrepancies = collect_by_key(
        sales.payment_reconciliation(spark, market.write()), "order_id"
    )
    assert {order_id: row[1:] for order_id, row in discrepancies.items()} == {
        "over": (11, 11.01, 0.01, "overpaid"),
        "under": (11, 0, -11, "underpaid"),
        "unpaid": (11, 0, -11, "no_payment"),
        "empty": (0, 11, 11, "no_items"),
    }


def test_on_time_uplift_and_freight_subsidy_scenarios(spark, market):
    market.order("punctual", scores=(5,), items=((10, 2.5), (0, 9)))
    market.order("late", scores=(1,), delay=DAY, items=((30, 9.5),))
    data_dir = market.write()
    assert collect_single_row(scenarios.on_time_score_uplift(spark, data_dir)) == (
        "AA",
        2,
        1,
        3,
        5,
        1,
        1,
    )
    assert collect_single_row(scenarios.freight_subsidy_by_state(spark, data_dir)) == (
        "AA",
        2,
        1,
        2,
        5,
    )
