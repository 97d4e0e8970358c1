"""Check that each query with reference SQL matches its columns, types, rows and row order."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallbook import Tables
from stallbook.operators.facts import materialize_order_facts
from stallbook.plain_sql import load_reference_queries
from stallbook.plans.exports import FULL_REPORT_SET
from stallbook.plans.publishing import CORE_ANALYSES
from stallbook.plans.refresh import with_duplicates_collapsed
from stallbook.registry import get_all_commands
from tests.compare import assert_matches_sql
from tests.market import generate_dirty_marketplace

STATEMENTS = load_reference_queries()
QUERIES = get_all_commands()
ANALYSES = [name for name in STATEMENTS if ".operators." in QUERIES[name].__module__]
REFRESHED = [
    *CORE_ANALYSES,
    *(report.__name__ for report in FULL_REPORT_SET.reports.values()),
]


def compare_all(spark, query_names, source, data_dir):
    """Run the comparisons concurrently and return one future per query for its test to check."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, source), STATEMENTS[name], data_dir)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.fixture(scope="module")
def comparisons(spark, any_data):
    return compare_all(spark, STATEMENTS, any_data, any_data)


@pytest.fixture(scope="module")
def repeated_keys(tmp_path_factory):
    market = generate_dirty_marketplace(tmp_path_factory.mktemp("repeated"), seed=2)
    other_market = generate_dirty_marketplace(market.folder, seed=3)
    for table in ("order_headers", "customers", "products"):
        market.rows[table] += other_market.rows[table][::7]
    for table, rows in market.rows.items():
        rows += rows[::5] + [(None, *row[1:]) for row in rows[:2]]
    market.add("customers", "c5", None)
    return market.write()


@pytest.fixture(scope="module")
def comparisons_with_repeated_keys(spark, settings, repeated_keys):
    with settings({"spark.sql.ansi.enabled": "false"}):
        tables = Tables.from_folder(spark, repeated_keys, unique_keys=False)
        return compare_all(spark, ANALYSES, tables, repeated_keys)


@pytest.fixture(scope="module")
def comparisons_with_collapsed_copies(spark, repeated_keys):
    tables = with_duplicates_collapsed(
        Tables.from_folder(spark, repeated_keys, unique_keys=False)
    )
    return compare_all(spark, REFRESHED, tables, repeated_keys)


@pytest.fixture(scope="module")
def comparisons_on_shared_facts(spark, messy_data):
    tables = materialize_order_facts(
        Tables.from_folder(spark, messy_data), payment_methods=True
    )
    return compare_all(spark, ANALYSES, tables, messy_data)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_matches_sql_with_duplicate_keys_and_ansi_off(
    comparisons_with_repeated_keys, name
):
    comparisons_with_repeated_keys[name].result()


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_matches_sql_with_materialized_order_facts(
    comparisons_on_shared_facts, name
):
    comparisons_on_shared_facts[name].result()
