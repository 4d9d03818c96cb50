"""Batch classification of distinct keywords with a pluggable classifier.

A classifier turns *requests* (request_id, keywords) into *calls*, which add ``requested_at`` and
the raw ``reply``. New and recorded calls share a schema, so ``replies`` decodes and audits both
the same way.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from logging import getLogger
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.operators.common.ranking import with_row_index
from watchgrain.operators.search.genres import classify_with_fallbacks, with_examples
from watchgrain.operators.search.replies import decode_replies
from watchgrain.sources import schemas
from watchgrain.sources.parquet_tables import read_or_empty
from watchgrain.sources.scratch import materialize, generate_scratch_path

BATCH_SIZE = 50
MAX_CONCURRENT_CALLS = 30
CALLS_PER_WAVE = 10_000


def distinct_keywords(df: DataFrame, column: str = "most_search") -> DataFrame:
    """Return the distinct non-null values of ``column`` as ``keyword``."""
    return df.select(F.col(column).alias("keyword")).dropna().distinct()


def estimate_workload(
    top_keywords: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count the rows, distinct top keywords and required classifier calls per month."""
    monthly_counts = top_keywords.groupBy("year_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("most_search").alias("keywords"),
    )
    return monthly_counts.withColumn("calls", F.ceil(F.col("keywords") / batch_size))


def with_batch_number(keywords: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add a consecutive ``batch_no`` from 0 to distinct keywords. Only the last may be partial."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    indexed = with_row_index(keywords, ["keyword"], "batch_no")
    return indexed.withColumn("batch_no", F.floor(F.col("batch_no") / batch_size))


def build_keyword_requests(
    keywords: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch distinct keywords into requests numbered from 0."""
    batches = with_batch_number(keywords, batch_size).groupBy(
        F.col("batch_no").alias("request_id")
    )
    return batches.agg(F.sort_array(F.collect_list("keyword")).alias("keywords"))


def iter_request_chunks(requests: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Yield requests in consecutive ID ranges, so paid results can be saved after each chunk."""
    materialized = materialize(requests.select("request_id", "keywords"), "requests")
    min_id, max_id = materialized.agg(F.min("request_id"), F.max("request_id")).first()
    if min_id is not None:
        for start_id in range(min_id, max_id + 1, chunk_size):
            yield materialized.filter(
                F.col("request_id").between(start_id, start_id + chunk_size - 1)
            )


def explode_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request and keyword, for table-based classifiers."""
    return requests.select("request_id", F.explode("keywords").alias("keyword"))


def group_into_calls(classified: DataFrame, is_answered: Column) -> DataFrame:
    """Aggregate :func:`explode_requests` rows with an added ``genre`` into one call per request."""
    entries = F.collect_list(F.when(is_answered, F.struct("keyword", "genre")))
    return classified.groupBy("request_id").agg(
        _utc_now().alias("requested_at"),
        F.sort_array(F.collect_list("keyword")).alias("keywords"),
        F.to_json(F.map_from_entries(entries)).alias("reply"),
    )


class Classifier(Protocol):
    def answer(self, requests: DataFrame, max_concurrent_calls: int) -> DataFrame:
        """Return one call per request, keeping external calls within the concurrency limit."""


def classify_keywords(
    keywords: DataFrame,
    classifier: Classifier,
    batch_size: int = BATCH_SIZE,
    max_concurrent_calls: int = MAX_CONCURRENT_CALLS,
) -> DataFrame:
    """Send distinct keywords to the classifier, and return its decoded reply for each."""
    requests = build_keyword_requests(keywords, batch_size)
    return decode_replies(classifier.answer(requests, max_concurrent_calls))


@dataclass(frozen=True)
class DictionaryClassifier:
    """Classifies keywords by joining a dictionary table, omitting unmatched ones from the reply.

    With ``fuzzy``, it applies the same guidance a model is given: labelled examples, spelling
    variants, word hints and the nearest title.
    """

    dictionary: DataFrame
    fuzzy: bool = False

    def answer(self, requests: DataFrame, max_concurrent_calls: int) -> DataFrame:
        keywords = explode_requests(requests)
        if self.fuzzy:
            classified = classify_with_fallbacks(
                keywords, with_examples(self.dictionary)
            )
            return group_into_calls(classified, F.col("matched_by") != "default")
        lookup = self.dictionary.select("keyword", "genre", F.lit(True).alias("known"))
        return group_into_calls(
            keywords.join(lookup, "keyword", "left"), F.col("known")
        )


@dataclass(frozen=True)
class RemoteClassifier:
    """Queries a remote model by calling ``ask(keywords) -> reply`` on the executors.

    A call that raises is recorded with a null reply and does not fail the job. Calls are billed and
    may be non-deterministic, so they run in chunks that are persisted immediately: rereading the
    result triggers no calls, and losing an executor reruns only its part of the current chunk.
    """

    ask: Callable[[list[str]], str]
    calls_per_wave: int = CALLS_PER_WAVE

    def answer(self, requests: DataFrame, max_concurrent_calls: int) -> DataFrame:
        if max_concurrent_calls < 1:
            raise ValueError(
                f"max_concurrent_calls must be positive, not {max_concurrent_calls}"
            )
        spark = requests.sparkSession
        # Tasks times threads equals the concurrency limit, even with fewer cores than calls.
        max_tasks = min(spark.sparkContext.defaultParallelism, max_concurrent_calls)
        num_tasks = max(
            n for n in range(1, max_tasks + 1) if max_concurrent_calls % n == 0
        )
        make_calls = _make_batch_caller(
            self.ask, threads=max_concurrent_calls // num_tasks
        )

        scratch_path = generate_scratch_path(spark, "calls")
        for chunk in iter_request_chunks(requests, self.calls_per_wave):
            schema = f"{chunk.schema.toDDL()}, reply string"
            calls = chunk.repartition(num_tasks).mapInArrow(make_calls, schema)
            calls.withColumn("requested_at", _utc_now()).write.mode("append").parquet(
                scratch_path
            )
        return read_or_empty(spark, scratch_path, schemas.CLASSIFIER_REPLIES)


def _utc_now() -> Column:
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())


def _make_batch_caller(ask: Callable[[list[str]], str], threads: int):
    def fetch_reply_or_none(keywords: list[str]) -> str | None:
        try:
            return ask(keywords).encode(errors="replace").decode()
        except Exception as error:
            getLogger("watchgrain").warning("a classifier call failed: %r", error)
            return None

    def make_calls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                replies = pool.map(fetch_reply_or_none, batch["keywords"].to_pylist())
                yield batch.append_column("reply", pa.array(replies, pa.string()))

    return make_calls
