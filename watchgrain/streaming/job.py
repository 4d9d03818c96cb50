"""Base class for streaming jobs: directory layout, checkpointing and idempotent batch writes."""

import logging
from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from watchgrain.session import settings
from watchgrain.sources.merged_table import MergedTable
from watchgrain.sources.scratch import generate_scratch_path, scratch_scope

log = logging.getLogger(__name__)

# In update mode a no-data batch emits nothing, and the next batch with data evicts expired state.
_STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# A snapshot opened by a reader stays available for this many subsequent batches.
_BATCHES_TO_RETAIN = 20


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    On restart, Spark replays the unfinished batch with the same ID. The tables track committed
    batch IDs, so no row is lost or counted twice. While running, the job expires the older table
    versions that it wrote itself.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[MergedTable] = []

    def run(self, source: DataFrame, every: str | None = None) -> None:
        """Process the data that has arrived since the last run.

        If ``every`` is set to a trigger interval (such as ``"10 minutes"``), keep polling for new
        data until a query is stopped or fails. Otherwise, process all available data and return.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with settings(self.spark, _STREAM_SETTINGS), ExitStack() as stack:
            queries: list[StreamingQuery] = []
            for name, writer in self._writers(source).items():
                checkpoint = f"{self.folder}/checkpoints/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
                stack.callback(queries[-1].stop)
            _monitor_queries(queries)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of :meth:`_transform` output into the tables."""

    def _transform(self, source: DataFrame) -> DataFrame:
        return source

    def _writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self._apply(batch_df, batch_id)
            if batch_id and batch_id % _BATCHES_TO_RETAIN == 0:
                for table in self._tables:
                    table.expire(keep=_BATCHES_TO_RETAIN)

        writer = self._transform(source).writeStream.outputMode("update")
        return {"table": writer.foreachBatch(process_batch)}

    def _table(self, name: str, schema: str, partition_by: str) -> MergedTable:
        self._tables.append(
            MergedTable(self.spark, f"{self.folder}/{name}", schema, partition_by)
        )
        return self._tables[-1]

    def _hold(self, batch_df: DataFrame) -> DataFrame:
        """Materialize ``batch_df`` as Parquet and read it back in the job's own session.

        A stateful stream's session disables adaptive query execution, which the merges need.
        """
        path = generate_scratch_path(self.spark, "arrival")
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)


def _monitor_queries(queries: list[StreamingQuery]) -> None:
    """Poll the queries round-robin until they terminate, so that any failure is raised.

    Spark silently drops rows older than the watermark, so each poll also checks the batches since
    the previous poll and warns about dropped rows.
    """
    active_queries = [(query, -1) for query in queries]
    while active_queries:
        query, last_warned_batch_id = active_queries.pop(0)
        terminated = query.awaitTermination(timeout=5)
        for progress in query.recentProgress:
            num_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if num_dropped and progress.batchId > last_warned_batch_id:
                last_warned_batch_id = progress.batchId
                log.warning(
                    "batch %d lost rows because their day came out of order",
                    last_warned_batch_id,
                )
        if not terminated:
            active_queries.append((query, last_warned_batch_id))
