"""Read and write a tokenized corpus as ORC files sorted by ascending document id.

::

    tokens/part-*.orc   doc_id, shard, offset, n_tokens, ids
    shards/part-*.orc   shard, start: the total token count of all preceding shards

ORC stores token ids with integer run-length encoding, in stripes that Spark reads in parallel.
Row indexes and Bloom filters on ``doc_id`` let lookups skip stripes and row groups that cannot
contain the document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchgrain.llm.arrays import split_batches, list_array, sanitise_text
from watchgrain.llm.tokens import make_encoder_factory

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, start bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 32 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` to each, and write them to a new folder.

    Documents are never split or truncated. Null text is treated as empty and produces only
    ``end_id``. Null document ids sort first, and rows with the same id are ordered by text hash.
    The shard table is written last, so the output of an interrupted write cannot be read.
    """
    get_encoder = make_encoder_factory(tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": list_array(ids.view(np.int32), offsets),
                }
            )
            tokens_written += len(ids)

    # Sort before tokenizing, since texts are smaller than their token ids. The row id lets range
    # partitioning split runs of duplicate rows; sorting first keeps it deterministic on task retry.
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    )
    sort_keys = ["doc_id", "hash"]
    hashed_df = texts_df.withColumn("hash", F.xxhash64("text")).sortWithinPartitions(
        *sort_keys
    )
    indexed_df = hashed_df.withColumn("row", F.monotonically_increasing_id())
    sorted_df = indexed_df.repartitionByRange(*sort_keys, "row").sortWithinPartitions(
        *sort_keys
    )
    sharded_df = sorted_df.select(
        "doc_id", F.spark_partition_id().alias("shard"), "text"
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    sharded_df.mapInArrow(encode_batches, _TOKENS_SCHEMA).write.options(
        **orc_options
    ).orc(f"{folder}/tokens")

    sizes_df = (
        _read(docs.sparkSession, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    sizes_df.select("shard", shard_start.alias("start")).write.orc(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return doc_id, start (the document's global token offset), n_tokens and ids.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is pruned when unused.
    """
    shards_df = spark.read.schema(_SHARDS_SCHEMA).orc(f"{folder}/shards")
    joined_df = _read(spark, folder).join(shards_df, "shard")
    global_offset = F.col("start") + F.col("offset")
    return joined_df.select("doc_id", global_offset.alias("start"), "n_tokens", "ids")


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
