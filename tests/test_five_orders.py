"""Check profiles, reports and charts against hand-calculated results for a five-order dataset."""

from datetime import date

import pytest

from stallbook.registry import get_all_commands
from tests.compare import assert_same_rows
from tests.market import DAY, PURCHASE, MarketplaceBuilder

DECEMBER = date(2017, 12, 1)
JANUARY = date(2018, 1, 1)

EXPECTED = {
    "customer_identity_audit": [(5, 5, 4, 1)],
    "date_coverage": [(date(2017, 12, 10), date(2018, 1, 10), 2, 5, 0, 1, 4)],
    "delay_vs_review_by_state": [("AA", -0.5, 3.75), ("CC", 8.0, 1.0)],
    "delivery_trend": [(DECEMBER, 1, 0.0, 8.0), (JANUARY, 2, 100.0, -0.5)],
    "late_one_star_lift": [(3, 1, 100 / 3, 100.0, 3.0)],
    "monthly_gmv_vs_average": [(DECEMBER, 60.0, 61.5), (JANUARY, 63.0, 61.5)],
    "on_time_rate_by_state": [("CC", 1, 0, 0.0, True), ("AA", 2, 2, 100.0, False)],
    "order_frequency_distribution": [(1, 2, 66.67), (2, 1, 33.33)],
    "order_status_distribution": [
        ("delivered", 3, 60.0),
        ("canceled", 1, 20.0),
        ("shipped", 1, 20.0),
    ],
    "payment_mix": [
        ("credit_card", 5, 123.0, 24.6, 1.0, 83.3),
        (None, 1, None, None, 0.0, 16.7),
    ],
    "report_customer_retention": [(3, 2, 1, 33.33, 1.333)],
    "report_freight_by_state": [
        ("CC", 2, 20.0, 11.5, 50.0),
        ("AA", 2, 16.67, 2.33, 13.3),
    ],
    "report_review_by_delay_ranked": [
        ("On time or early", 3, 3.333, 33.3, 33.3),
        ("Very late (>7 days)", 1, 1.0, 100.0, 0.0),
    ],
    "review_score_histogram": [(None, 2), (1.0, 1), (2.5, 1), (5.0, 1)],
    "seller_revenue_concentration": [
        (1, 1, 50.0, 500 / 9, 500 / 9),
        (2, 1, 40.0, 400 / 9, 100.0),
    ],
    "state_gmv_concentration": [
        ("AA", 2, 57.0, 5700 / 117, -0.5, 2),
        ("CC", 2, 60.0, 6000 / 117, 8.0, 1),
    ],
    "state_map_points": [("AA", -15.0, -45.0, 206.0, 2), ("CC", None, None, 60.0, 1)],
    "top_states": [("AA", 2, 1, 57.0, 19.0), ("CC", 1, 1, 60.0, 60.0)],
}

# These queries filter sellers or categories by a minimum order count unless it is disabled.
EXPECTED_WITHOUT_MINIMUM = {
    "category_review_scores": [("books", 1.0), ("toys", 3.0)],
    "report_seller_performance": [
        ("s1", "BB", 2, 90.0, 18.0, 3.0, 2.0),
        ("s2", "BB", 1, 40.0, 40.0, 1.0, 2.0),
    ],
    "seller_state_distribution": [("BB", 2, 130.0)],
    "top_sellers": [("s1", "BB", 90.0, 3.0, 2.0), ("s2", "BB", 40.0, 1.0, 2.0)],
}


@pytest.fixture(scope="module")
def five_orders(tmp_path_factory):
    market = MarketplaceBuilder(tmp_path_factory.mktemp("five-orders"))
    remote_location = {"state": "CC", "zip_prefix": "03000"}
    book_kwargs = {"seller": "s2", "category": "books", **remote_location}
    market.order("early", person="ann", scores=(5,))
    multi_row_kwargs = {
        "items": ((20, 4), (20, 2)),
        "payments": (30, 16),
        "scores": (1, 4),
    }
    market.order("punctual", person="ann", delay=0 * DAY, **multi_row_kwargs)
    late_kwargs = {"purchased": PURCHASE - 31 * DAY, "delay": 8 * DAY, "scores": (1,)}
    market.order(
        "late",
        person="bob",
        items=((40, 20),),
        payments=(60,),
        **late_kwargs,
        **book_kwargs
    )
    market.order(
        "canceled",
        status="canceled",
        delay=None,
        items=((5, 1),),
        payments=(6,),
        **remote_location
    )
    market.order(
        "unpaid",
        status="shipped",
        delay=None,
        items=((0, 3),),
        payments=(),
        **book_kwargs
    )
    market.add("order_payments", "unknown", 1, None, 0, None)
    market.add("geolocation", "01000", -10, -40)
    market.add("geolocation", "01000", -20, -50)
    return market.write()


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, five_orders, name):
    assert_same_rows(
        get_all_commands()[name](spark, five_orders).collect(), EXPECTED[name]
    )


@pytest.mark.parametrize("name", EXPECTED_WITHOUT_MINIMUM)
def test_min_orders_filters_low_volume_sellers_and_categories(spark, five_orders, name):
    query = get_all_commands()[name]
    assert query(spark, five_orders).collect() == []
    rows = query(spark, five_orders, min_orders=0).collect()
    assert_same_rows(rows, EXPECTED_WITHOUT_MINIMUM[name])


def test_rfm_scores_are_higher_for_recent_frequent_or_high_spend_customers(
    spark, five_orders
):
    scores_df = get_all_commands()["rfm_scores_high_is_best"](spark, five_orders).drop(
        "rfm_segment"
    )
    assert sorted(scores_df.collect()) == [
        ("ann", 280, 2, 57, 2, 2, 1),
        ("bob", 311, 1, 60, 1, 1, 2),
    ]
