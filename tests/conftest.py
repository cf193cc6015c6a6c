import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cdcmart.plans.derive import derive_table
from cdcmart.plans.runner import run
from cdcmart.plans.warehouse import Warehouse
from cdcmart.session import build_session
from cdcmart.sources.feed import Sources
from tests.support.feeds import Feed
from tests.support.odd_rows import add_edge_case_rows

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the time zone, so test in one with DST and a half-hour UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample sources at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_dir(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample sources plus edge-case rows."""
    return add_edge_case_rows(Feed.read(str(data_dir / "sf0.001")), seed=1).write(
        tmp_path_factory.mktemp("mixed")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty source tables."""
    return Feed().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def loaded(spark: SparkSession, mixed_dir: str) -> Warehouse:
    """Return a warehouse after an initial full load of `mixed_dir`. Tests must treat it as read-only."""
    warehouse = Warehouse.fresh(spark)
    run(warehouse, Sources.open(spark, mixed_dir), "full")
    return warehouse


@pytest.fixture
def feed() -> Feed:
    """Return a feed with store S0001 registered and no events."""
    feed = Feed()
    feed.store("S0001")
    return feed


@pytest.fixture
def sources_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[Feed], Sources]:
    """Return a function that writes a snapshot of a feed and opens it as `Sources`."""
    return lambda feed: Sources.open(
        spark, feed.write(tmp_path_factory.mktemp("sources"))
    )


@pytest.fixture
def build(
    feed: Feed, sources_of: Callable[[Feed], Sources]
) -> Callable[[str], DataFrame]:
    """Return a function that computes a table from the test's feed."""
    return lambda table_name: derive_table(sources_of(feed), table_name)
