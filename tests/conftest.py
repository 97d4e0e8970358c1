import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.dirty_delivery import generate_dirty_records
from tests.market import MarketplaceBuilder, generate_dirty_marketplace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with default planner settings, in a time zone where DST skips midnight."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return generate_dirty_marketplace(tmp_path_factory.mktemp("messy"), seed=1).write()


@pytest.fixture(scope="session")
def dirty_delivery(tmp_path_factory):
    delivery = MarketplaceBuilder(tmp_path_factory.mktemp("dirty"))
    delivery.rows["csv_records"] = generate_dirty_records(seed=1)
    return delivery.write()


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return MarketplaceBuilder(tmp_path_factory.mktemp("empty")).write()


@pytest.fixture(scope="module", params=["sample_data", "messy_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def market(tmp_path):
    return MarketplaceBuilder(tmp_path / "market")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
