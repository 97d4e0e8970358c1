import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ntile, when

from stallbook.operators import tiles
from stallbook.operators.tiles import asc_sort_key, desc_sort_key, with_ntiles
from stallbook.plain_sql import load_reference_queries
from stallbook.plans.catalog import sql_query
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def tiny_limits(monkeypatch):
    """Reduce the sample size so small inputs exercise the multi-pass search used at scale."""
    monkeypatch.setattr(tiles, "SAMPLE_ROWS", 400)


def brute_force_tiles(ordered_ids, num_tiles):
    size, remainder = divmod(len(ordered_ids), num_tiles)
    labels = [
        tile
        for tile in range(1, num_tiles + 1)
        for _ in range(size + (tile <= remainder))
    ]
    return dict(zip(ordered_ids, labels))


@pytest.mark.parametrize(
    ("rows", "count", "max_rows"),
    [
        (0, 4, None),
        (1, 4, None),
        (3, 5, 9_000),
        (7, 5, None),
        (9, 1, None),
        (6_001, 3, None),
    ],
)
def test_ntiles_match_brute_force_with_ties_and_nulls(
    spark, tiny_limits, rows, count, max_rows
):
    rng = random.Random(rows)
    values = {
        f"same-prefix-{n}": rng.choice([None, 1, 1, 1, 1, -2, n]) for n in range(rows)
    }
    df = spark.createDataFrame(list(values.items()), "id string, value int")
    orderings = {
        "up": asc_sort_key(col("value"), nulls_first=False),
        "down": desc_sort_key(col("value")),
    }

    result = with_ntiles(df, count, orderings, tie_break=col("id"), max_rows=max_rows)

    asc_ids = sorted(
        values, key=lambda key: (values[key] is None, values[key] or 0, key)
    )
    desc_ids = sorted(
        values, key=lambda key: (values[key] is not None, -(values[key] or 0), key)
    )
    asc = brute_force_tiles(asc_ids, count)
    desc = brute_force_tiles(desc_ids, count)
    assert_same_rows(
        result.collect(), [(key, values[key], asc[key], desc[key]) for key in values]
    )


@pytest.mark.parametrize("max_rows", [200_003, 50_000_000])
def test_ntiles_match_spark_ntile_at_default_limits_without_window(spark, max_rows):
    value = when(col("id") % 3 == 0, 0).otherwise(F.hash("id") % 1000)
    df = spark.range(200_003).withColumn("value", value)
    orderings = {"tile": asc_sort_key(col("value"))}

    result = with_ntiles(df, 5, orderings, tie_break=col("id"), max_rows=max_rows)

    assert "Window" not in result._jdf.queryExecution().optimizedPlan().toString()
    comparison_df = result.withColumn(
        "wanted", ntile(5).over(Window.orderBy("value", "id"))
    )
    assert comparison_df.where("tile <=> wanted").count() == 200_003


def test_raises_when_search_bounds_miss_tile_boundary(spark, tiny_limits, monkeypatch):
    monkeypatch.setattr(tiles, "_BRACKET_SIGMAS", 0)
    orderings = {"tile": asc_sort_key(col("id"))}
    with pytest.raises(Exception, match="missed a row"):
        with_ntiles(spark.range(100_000), 10, orderings, tie_break=col("id")).collect()


def test_seller_view_ranks_without_materializing(spark, messy_data):
    view = sql_query(spark, messy_data, statement="SELECT * FROM v_seller_metrics")
    assert all(messy_data in path for path in view.inputFiles())
    assert_matches_sql(view, load_reference_queries()["seller_metrics"], messy_data)
