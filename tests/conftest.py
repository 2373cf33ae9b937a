from __future__ import annotations

import functools
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from placelink.plans.linkage import Linkage
from placelink.session import build_session
from placelink.sources.scratch import CHECKPOINT_SETTING
from placelink.sources.tables import literal_table
from placelink.sources.versioned import VersionedTable
from placelink.specs import FEEDS
from tests.messy_tables import generate_messy_tables, write_tables
from tests.support import session_setting


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: literal_table(spark, rows, schema)


@pytest.fixture
def opened(monkeypatch) -> dict[str, set[str]]:
    """Record the bucket directories read by subsequent ``VersionedTable`` scans, keyed by table name."""
    scanned_buckets = defaultdict(set)
    original_scan = VersionedTable._scan

    def scan_spy(self, *paths):
        df = original_scan(self, *paths)
        scanned_buckets[Path(self.folder).name].update(
            Path(file).parent.name for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(VersionedTable, "_scan", scan_spy)
    return scanned_buckets


@pytest.fixture
def scratch_labels(spark, tmp_path_factory) -> Iterator[Callable[[], list[str]]]:
    """Set up an isolated checkpoint directory and yield a function that lists the labels of its tables."""
    checkpoint_dir = tmp_path_factory.mktemp("scratch")
    with session_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with session_setting(spark, CHECKPOINT_SETTING, str(checkpoint_dir)):
            yield lambda: sorted(
                path.name.partition("-")[0] for path in checkpoint_dir.iterdir()
            )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset large enough for model evaluation."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", autouse=True)
def shared_linkages() -> Iterator[None]:
    """Cache ``Linkage.from_folder`` so jobs on one folder reuse records and links, like reports on one ``Linkage``."""
    cached = functools.cache(Linkage.from_folder)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Linkage,
            "from_folder",
            lambda spark, folder, feeds=FEEDS: cached(spark, folder, tuple(feeds)),
        )
        yield


@pytest.fixture(scope="session")
def messy(spark, messy_dir) -> Linkage:
    return Linkage.from_folder(spark, messy_dir)


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> Linkage:
    return Linkage.from_folder(spark, sample_dir)
