"""Read corpus tables (``<name>.parquet`` in one folder) and materialize intermediate tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from watchgrain.session import settings
from watchgrain.sources.scratch import materialize, generate_scratch_path, scratch_scope

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic int"
PAGES_SCHEMA = "page_id bigint, url string"

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class Corpus:
    """Lazy readers for the tables under ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        return self._read("documents", DOCUMENTS_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        """Toxicity labels for a subset of the documents."""
        return self._read("labels", LABELS_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        """URLs of crawled pages."""
        return self._read("pages", PAGES_SCHEMA)

    @property
    def embeddings(self) -> DataFrame:
        """The ``vec_id`` and ``embedding`` columns, preserving the stored precision."""
        embeddings_df = self.spark.read.parquet(f"{self.folder}/embeddings.parquet")
        return embeddings_df.select("vec_id", "embedding")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back.

    These tables are as large as the corpus, so they use zstd compression, and Spark deletes their
    shuffle files immediately instead of waiting for garbage collection.
    """
    with settings(df.sparkSession, _LOW_DISK_CONF):
        return materialize(df, name)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize ``compute()`` as :func:`store` does, then delete its intermediate tables."""
    output_path = generate_scratch_path(spark, name)
    with scratch_scope(spark), settings(spark, _LOW_DISK_CONF):
        result_df = compute()
        result_df.write.parquet(output_path)
    return spark.read.schema(result_df.schema).parquet(output_path)
