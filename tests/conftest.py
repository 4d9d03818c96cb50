import itertools
import uuid
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import tables_folder
from watchgrain.session import settings
from watchgrain.sources import filesystem
from watchgrain.sources.database import Database

_SMALL_JOB_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=_SMALL_JOB_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    context = session.sparkContext
    context.setLogLevel("ERROR")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(params=["supplied", "odd"])
def folder(request) -> str:
    """Run a test against both the smallest supplied dataset and the edge-case tables."""
    if request.param == "odd":
        return request.getfixturevalue("odd_folder")
    return tables_folder("sf0.001")


@pytest.fixture
def configure(spark):
    """Override the Spark session configuration for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(settings(spark, overrides))


@pytest.fixture
def like_a_cluster(configure):
    """Disable automatic broadcast joins and partition coalescing to mimic plans for large data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def database(spark, tmp_path_factory) -> Database:
    """Return an empty in-memory Derby database in the session's JVM. No server or port is needed."""
    log_file = tmp_path_factory.getbasetemp() / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_file))
    return Database(f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a failure after the enclosed job writes its n-th table but before it commits it."""
    write_text = filesystem.write_text

    @contextmanager
    def inject_failure(commit_number: int):
        commit_counter = itertools.count(1)

        def write_or_fail(spark: SparkSession, path: str, text: str) -> None:
            if next(commit_counter) == commit_number:
                raise RuntimeError("stopped by the test")
            write_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(filesystem, "write_text", write_or_fail)
            yield

    return inject_failure
