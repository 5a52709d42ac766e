import itertools
import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from revload.sources.folders import Folder
from revload.sources.lakehouse import Lakehouse
from tests.books import write_extracts
from tests.odd_book import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone far from UTC to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(
        spark, str(tmp_path / "lake house"), prefix=f"t{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that fails a job just before, or just ``after``, its n-th commit.

    With ``any_move``, every file or folder move counts, not just the one that commits a write.
    """
    original_move_to = Folder.move_to

    @contextmanager
    def inject_failure(write, after=False, any_move=False):
        counter = itertools.count(1)

        def move_or_fail(folder, target):
            should_fail = (any_move or folder.name.startswith("incoming-")) and next(
                counter
            ) == write
            if after or not should_fail:
                original_move_to(folder, target)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "move_to", move_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def books(tmp_path_factory):
    """Map dataset names to extract folders: three scale factors, edge cases and an empty set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "odd": write_extracts(
            tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
        ),
        "empty": write_extracts(tmp_path_factory.mktemp("empty")),
    }
