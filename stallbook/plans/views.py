"""The four reporting views, written in Spark SQL because a catalog stores views only as text.

They return the same rows as ``orders_full``, ``seller_metrics``, ``category_performance`` and
``geo_orders``, even with duplicate keys. Like those queries, they join pre-aggregated tables and
weight by row counts to avoid a fan-out across payments, reviews and geolocation points.
"""

from stallbook.functions.orders import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    SECONDS_PER_DAY,
    SHIPPED,
    VOID_STATUSES,
)
from stallbook.operators.orders import REVIEW_LABELS
from stallbook.operators.sellers import ESTABLISHED_MIN_ORDERS


def _ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """Build SQL for an exact division, rounded half away from zero."""
    scale = 10 ** (places + 1)
    return (
        f"round(({numerator}) * {scale}BD DIV nullifzero({denominator}), -1) / {scale}"
    )


def _weighted_mean_sql(value: str, weight: str, places: int, unit: int = 1) -> str:
    denominator = f"sum(if({value} IS NULL, 0, {weight})) * {unit}"
    return _ratio_sql(f"sum({value} * {weight})", denominator, places)


def _seconds_between_sql(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def _days_between_sql(start: str, end: str) -> str:
    return f"double({_seconds_between_sql(start, end)}) / {SECONDS_PER_DAY}"


_IS_VALID = f"order_status NOT IN {VOID_STATUSES}"
_ROW_COUNT = "CAST(count(*) AS DECIMAL(19, 0))"
_REVIEW_WEIGHT = "coalesce(review_rows, 1)"
_GEOLOCATION_WEIGHT = "coalesce(point_rows, 1)"
_REVIEW_LABEL_CASES = " ".join(
    f"WHEN {score} THEN '{label}'" for score, label in REVIEW_LABELS.items()
)

_REVIEWS_PER_ORDER = f"""(
    SELECT order_id, {_ROW_COUNT} AS review_rows,
           sum(review_score) AS score_sum, count(review_score) AS score_count
    FROM order_reviews GROUP BY order_id)"""

_PAYMENTS_PER_ORDER = f"""(
    SELECT order_id, {_ROW_COUNT} AS payment_rows,
           sum(payment_value) AS paid, count(payment_value) AS paid_count,
           max(payment_installments) AS payment_installments,
           if(count(payment_type) > 0,
              array_join(sort_array(collect_set(payment_type)), ', '), NULL) AS payment_type
    FROM order_payments GROUP BY order_id)"""

ORDERS_FULL = f"""
    SELECT order_id, order_status, {PURCHASED},
           trunc(date({PURCHASED}), 'month') AS order_month,
           trunc(date({PURCHASED}), 'week') AS order_week,
           year({PURCHASED}) AS order_year,
           month({PURCHASED}) AS order_month_num,
           dayofweek({PURCHASED}) - 1 AS order_day_of_week,
           hour({PURCHASED}) AS order_hour,
           customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix,
           double(paid) AS total_payment, payment_installments, payment_type,
           item_count, double(price) AS total_price, double(freight) AS total_freight,
           {_ratio_sql("freight * 100", "price", 2)} AS freight_pct,
           {ESTIMATED}, {DELIVERED},
           {_days_between_sql(PURCHASED, DELIVERED)} AS actual_delivery_days,
           {_days_between_sql(PURCHASED, ESTIMATED)} AS promised_delivery_days,
           {_days_between_sql(ESTIMATED, DELIVERED)} AS delay_days,
           if({DELIVERED} <= {ESTIMATED}, 'On Time', 'Late') AS delivery_status,
           try_divide(score_sum, score_count) AS review_score,
           CASE try_divide(score_sum, score_count) {_REVIEW_LABEL_CASES} END AS review_label
    FROM order_headers
    LEFT JOIN {_PAYMENTS_PER_ORDER} USING (order_id)
    LEFT JOIN (
        SELECT order_id, count(*) AS item_count, sum(price) AS price, sum(freight_value) AS freight
        FROM order_items GROUP BY order_id
    ) USING (order_id)
    LEFT JOIN {_REVIEWS_PER_ORDER} USING (order_id)
    JOIN customers USING (customer_id)
"""

# To avoid sorting all sellers in one task, a rank is the sum of three counts: sellers in earlier
# value buckets (`band`), sellers in earlier sub-buckets of the same band (`lot`: same value and id
# prefix), and the row number within the lot.
# All three reuse the shuffle behind `placed`; nullable join keys would force one shuffle each.
# The quartiles are left-joined on their unique key, so the join is pruned when they are not used.
SELLER_METRICS = f"""
    WITH totals AS (
        SELECT seller_id, seller_state, seller_city,
               struct(seller_id, seller_state, seller_city) AS seller,
               count(DISTINCT order_id) AS total_orders,
               count(DISTINCT customer_unique_id) AS unique_customers,
               double(sum(price * {_REVIEW_WEIGHT})) AS gross_revenue,
               {_weighted_mean_sql("price", _REVIEW_WEIGHT, 2)} AS avg_item_price,
               {_ratio_sql("sum(score_sum)", "sum(score_count)", 3)} AS avg_review_score,
               {_weighted_mean_sql(_seconds_between_sql(PURCHASED, SHIPPED), _REVIEW_WEIGHT, 1, SECONDS_PER_DAY)}
                   AS avg_fulfillment_days,
               try_divide(sum(score_sum), sum(score_count)) AS score
        FROM order_headers
        JOIN customers USING (customer_id)
        LEFT JOIN {_REVIEWS_PER_ORDER} USING (order_id)
        JOIN order_items USING (order_id)
        JOIN sellers USING (seller_id)
        WHERE order_status = 'delivered'
        GROUP BY seller_id, seller_state, seller_city
        HAVING total_orders >= {ESTABLISHED_MIN_ORDERS}
    ), keyed AS (
        SELECT seller, ordering, coalesce(-measure, double('-inf')) AS position,
               coalesce(rint(asinh(position) * 1000), 0) AS band,
               coalesce(left(seller_id, 3), '') AS lot
        FROM totals LATERAL VIEW posexplode(array(gross_revenue, score)) AS ordering, measure
    ), placed AS (
        SELECT *, row_number() OVER (PARTITION BY ordering, band, position, lot ORDER BY seller)
                      AS in_lot
        FROM keyed
    ), lots AS (
        SELECT ordering, band, position, lot, max(in_lot) AS size,
               sum(max(in_lot)) OVER (PARTITION BY ordering, band ORDER BY position, lot)
                   - max(in_lot) AS in_earlier_lots
        FROM placed GROUP BY ordering, band, position, lot
    ), bands AS (
        SELECT ordering, band, sum(sum(size)) OVER (PARTITION BY ordering) AS everyone,
               sum(sum(size)) OVER (PARTITION BY ordering ORDER BY band) - sum(size)
                   AS in_earlier_bands
        FROM lots GROUP BY ordering, band
    ), ranked AS (
        SELECT *, in_earlier_bands + in_earlier_lots + in_lot AS place
        FROM placed JOIN (SELECT * FROM lots JOIN bands USING (ordering, band))
            USING (ordering, band, position, lot)
    ), tiled AS (
        SELECT *, size(filter(sequence(0, 3),
                              cut -> place > cut * (everyone DIV 4) + least(cut, everyone % 4)))
                      AS quartile
        FROM ranked
    ), quartiles AS (
        SELECT seller, min_by(quartile, ordering) AS revenue_quartile,
               max_by(quartile, ordering) AS quality_quartile
        FROM tiled GROUP BY seller
    )
    SELECT seller_id, seller_state, seller_city, total_orders, unique_customers, gross_revenue,
           avg_item_price, avg_review_score, avg_fulfillment_days,
           revenue_quartile, quality_quartile
    FROM totals LEFT JOIN quartiles USING (seller)
"""

CATEGORY_PERFORMANCE = f"""
    WITH totals AS (
        SELECT coalesce(product_category_name_english, product_category_name, 'Unknown')
                   AS category_english,
               product_category_name AS category_portuguese,
               count(DISTINCT order_id) AS total_orders,
               count(DISTINCT seller_id) AS unique_sellers,
               sum(price * {_REVIEW_WEIGHT}) AS revenue,
               {_weighted_mean_sql("price", _REVIEW_WEIGHT, 2)} AS avg_item_price,
               {_weighted_mean_sql("freight_value", _REVIEW_WEIGHT, 2)} AS avg_freight,
               {_ratio_sql("sum(score_sum)", "sum(score_count)", 3)} AS avg_review_score
        FROM order_items
        JOIN order_headers USING (order_id)
        LEFT JOIN {_REVIEWS_PER_ORDER} USING (order_id)
        JOIN products USING (product_id)
        LEFT JOIN category_translation USING (product_category_name)
        WHERE {_IS_VALID}
        GROUP BY 1, 2
    )
    SELECT category_english, category_portuguese, total_orders, unique_sellers,
           double(revenue) AS gross_revenue, avg_item_price, avg_freight, avg_review_score,
           {_ratio_sql("revenue * 100", "all_revenue", 2)} AS revenue_share_pct
    FROM (SELECT *, sum(revenue) OVER () AS all_revenue FROM totals)
    ORDER BY gross_revenue DESC NULLS FIRST, category_english, category_portuguese
"""

GEO_ORDERS = f"""
    SELECT customer_state,
           count(DISTINCT order_id) AS total_orders,
           double(sum(paid * per_payment)) AS total_gmv,
           {_ratio_sql("sum(paid * per_payment)", "sum(paid_count * per_payment)", 2)}
               AS avg_order_value,
           {_ratio_sql("sum(score_sum * per_review)", "sum(score_count * per_review)", 3)}
               AS avg_review_score,
           {_weighted_mean_sql(_seconds_between_sql(ESTIMATED, DELIVERED), "per_payment * payment_rows", 1, SECONDS_PER_DAY)}
               AS avg_delay_days,
           try_divide(sum(lat_sum * per_point), sum(lat_count * per_point)) AS state_lat,
           try_divide(sum(lng_sum * per_point), sum(lng_count * per_point)) AS state_lng
    FROM (
        SELECT *, {_REVIEW_WEIGHT} * {_GEOLOCATION_WEIGHT} AS per_payment, payment_rows * {_GEOLOCATION_WEIGHT} AS per_review,
               payment_rows * {_REVIEW_WEIGHT} AS per_point
        FROM order_headers
        JOIN {_PAYMENTS_PER_ORDER} USING (order_id)
        LEFT JOIN {_REVIEWS_PER_ORDER} USING (order_id)
        JOIN customers USING (customer_id)
        LEFT JOIN (
            SELECT geolocation_zip_code_prefix AS customer_zip_code_prefix,
                   {_ROW_COUNT} AS point_rows,
                   double(sum(geolocation_lat)) AS lat_sum, count(geolocation_lat) AS lat_count,
                   double(sum(geolocation_lng)) AS lng_sum, count(geolocation_lng) AS lng_count
            FROM geolocation GROUP BY 1
        ) USING (customer_zip_code_prefix)
        WHERE {_IS_VALID}
    )
    GROUP BY customer_state
"""

VIEWS = {
    "v_orders_full": ORDERS_FULL,
    "v_seller_metrics": SELLER_METRICS,
    "v_category_performance": CATEGORY_PERFORMANCE,
    "v_geo_orders": GEO_ORDERS,
}
