"""Spark session setup for the CLI. Library code uses the session provided by the caller."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk rather than on the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_session(app_name: str, web_ui: bool = False) -> SparkSession:
    """Get or create a session. Launcher and cluster settings take precedence over the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", web_ui)
        .getOrCreate()
    )
    launch_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_SPARK_CONF.items():
        if not launch_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
