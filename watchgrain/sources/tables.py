"""Readers for the service's source tables, each stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from watchgrain.sources import schemas


def flatten_viewing(content_log: DataFrame) -> DataFrame:
    """Flatten the ``_source`` struct into top-level columns. A null struct yields null values."""
    return content_log.select("record_id", "log_date", "_source.*")


@dataclass(frozen=True)
class Tables:
    """Lazy readers for the tables under ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def content_log(self) -> DataFrame:
        """Viewing records as exported, with their fields nested in ``_source``."""
        return self._read("content_log", schemas.CONTENT_LOG)

    @property
    def viewing(self) -> DataFrame:
        """Viewing records: record_id, log_date, contract, app_name, total_duration, device."""
        return flatten_viewing(self.content_log)

    @property
    def viewing_lines(self) -> DataFrame:
        """Raw lines from the daily viewing files, each with its source file name."""
        return self._read("content_lines", schemas.CONTENT_LINES)

    @property
    def searches(self) -> DataFrame:
        """Search events, with both the daily file's date and the device timestamp."""
        return self._read("search_log", schemas.SEARCH_LOG)

    @property
    def dictionary(self) -> DataFrame:
        """Editor-curated lookup table of titles and their genres, one row per keyword."""
        return self._read("genre_dictionary", schemas.GENRE_DICTIONARY)

    @property
    def classifier_calls(self) -> DataFrame:
        """Logged language model calls: the keywords sent and the raw response."""
        return self._read("classifier_replies", schemas.CLASSIFIER_REPLIES)

    @property
    def labels(self) -> DataFrame:
        """Manually assigned genre labels for keywords, used for training and evaluation."""
        return self._read("keyword_labels", schemas.KEYWORD_LABELS)

    @property
    def links(self) -> DataFrame:
        """History of user-to-contract links."""
        return self._read("account_links", schemas.ACCOUNT_LINKS)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
