"""Test physical plans with automatic broadcast joins disabled and with skewed join keys."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import spark_partition_id

from stallbook import Tables
from stallbook.functions import skew
from stallbook.operators import categories, geography, sales, sellers
from stallbook.plain_sql import load_reference_queries
from stallbook.registry import get_all_commands
from tests.compare import assert_matches_sql
from tests.market import PURCHASE, generate_dirty_marketplace, make_order_row

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ANALYSES = {
    name: query
    for name, query in get_all_commands().items()
    if ".operators." in query.__module__
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def hot_data(tmp_path_factory):
    """Build data where one order, product, seller and customer ID each cover at least a third of a table."""
    market = generate_dirty_marketplace(tmp_path_factory.mktemp("hot"), seed=6)
    market.order("giant", scores=(1, 4, None) * 300)
    for i in range(1_500):
        market.add("order_items", "giant", i, "p3", "s3", PURCHASE, i / 100, 1)
        market.add(
            "order_headers", *make_order_row(f"resold{i}", customer_id="c-giant")
        )
    return market.write()


def test_analyses_avoid_python_workers_and_cross_joins(spark, settings, messy_data):
    with settings(NO_BROADCAST), ThreadPoolExecutor(6) as pool:
        plans = list(
            pool.map(
                lambda query: get_physical_plan(query(spark, messy_data)),
                ANALYSES.values(),
            )
        )
    for name, plan in zip(ANALYSES, plans):
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan), name


@pytest.mark.parametrize("unique_keys", [True, False])
@pytest.mark.parametrize(
    "query", [categories.category_revenue_ranking, categories.category_performance]
)
def test_distinct_counts_avoid_expand_operator(
    spark, settings, messy_data, query, unique_keys
):
    with settings(NO_BROADCAST):
        plan = get_physical_plan(
            query(spark, Tables.from_folder(spark, messy_data, unique_keys))
        )
    assert "Expand" not in plan


def test_per_order_item_aggregation_reuses_join_partitioning(
    spark, settings, messy_data
):
    tables = Tables.from_folder(spark, messy_data)
    with settings(NO_BROADCAST):
        plan = get_physical_plan(
            sellers.aggregate_seller_totals(
                tables, 1, known_customers=True, buyer="customer_id"
            )
        )
    assert "Expand" not in plan
    assert not re.search(r"hashpartitioning\(seller_id#\d+, order_id", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, settings, messy_data):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(sales.report_monthly_gmv(spark, messy_data))
    assert "ReadSchema: struct<order_id:string,freight_value:decimal(10,2)>" in plan
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(10,2)>" in plan
    assert re.search(
        r"PushedFilters: .*Not\(In\(order_status, \[canceled,unavailable", plan
    )
    assert "customer_id" not in plan


@pytest.mark.parametrize(
    "query",
    [
        sales.report_monthly_gmv,
        categories.report_category_revenue,
        sellers.report_seller_performance,
        sellers.seller_shipping_sla,
        geography.geo_orders,
    ],
)
def test_each_order_table_is_shuffled_by_order_id_only_once(
    spark, settings, messy_data, query
):
    with settings(NO_BROADCAST):
        plan = get_physical_plan(query(spark, messy_data))
    assert len(re.findall(r"Exchange hashpartitioning\(.*order_id", plan)) == 3


def test_hot_keys_detects_only_skewed_values(spark):
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS skewed", "id % 100 AS even"
    )
    assert skew.hot_keys(df, "skewed") == [-1]
    assert skew.hot_keys(df, "even") == []


@pytest.mark.parametrize(
    ("tasks", "line"),
    [(16, "1"), (1, "id")],
    ids=["identical rows", "rows stored together"],
)
def test_salted_join_distributes_hot_key_and_preserves_row_count(
    spark, settings, tasks, line
):
    facts_df = spark.range(90_000, numPartitions=tasks)
    facts_df = facts_df.selectExpr("if(id % 3 = 0, 0, id) AS key", f"{line} AS line")
    lookup_df = spark.range(80_000).toDF("key")
    with settings(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.salted_join(
            facts_df, lookup_df, "key", hot=[0], spread_by=["line"]
        )
        partition_counts = (
            joined_df.where("key = 0").groupBy(spark_partition_id()).count().collect()
        )
        assert joined_df.count() == facts_df.join(lookup_df, "key").count()
    assert sum(row_count for _, row_count in partition_counts) == 30_000
    assert max(row_count for _, row_count in partition_counts) < 15_000


@pytest.mark.parametrize("name", ["delivery_by_state", "route_delay_matrix"])
def test_salting_preserves_date_filter_pushdown(
    spark, settings, hot_data, monkeypatch, name
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(ANALYSES[name](spark, hot_data))
    assert "_salt" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(order_delivered_customer_date", plan)


def test_salting_preserves_query_results(spark, settings, hot_data, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    tables = Tables.from_folder(spark, hot_data)
    reference_queries = load_reference_queries()

    def verify_and_get_salted_keys(name):
        result_df = ANALYSES[name](spark, tables)
        assert_matches_sql(result_df, reference_queries[name], hot_data)
        return name, set(
            re.findall(
                r"hashpartitioning\((\w+)_id#\d+, _salt", get_physical_plan(result_df)
            )
        )

    with settings(NO_BROADCAST), ThreadPoolExecutor(6) as pool:
        salted_keys = dict(
            pool.map(
                verify_and_get_salted_keys, ANALYSES.keys() & reference_queries.keys()
            )
        )

    assert (
        salted_keys["orders_full"]
        == salted_keys["cohort_lifetime_value"]
        == {"customer"}
    )
    assert salted_keys["category_performance"] == {"order", "product"}
    # The seller view materializes its aggregates, hiding their joins, so check a query that does not.
    assert (
        salted_keys["top_sellers"]
        == salted_keys["delay_review_correlation"]
        == {"order", "customer"}
    )
    assert salted_keys["delivery_by_state"] == {"order", "customer", "seller"}
    assert salted_keys["seller_shipping_sla"] == {"order"}
    assert salted_keys["monthly_gmv_trend"] == set()


def test_hot_zip_prefixes_are_salted_when_geolocation_lookup_is_large(
    spark, settings, hot_data, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    with settings(NO_BROADCAST):
        plan = get_physical_plan(ANALYSES["freight_by_distance"](spark, hot_data))
    assert re.search(r"hashpartitioning\(customer_zip_code_prefix#\d+, _salt", plan)
