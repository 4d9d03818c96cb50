"""Compact small files and expire old commits to limit table growth without changing any rows."""

import logging
import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import functions as F

from watchgrain.session import settings
from watchgrain.sources import filesystem
from watchgrain.sources.filesystem import StorageUsage
from watchgrain.sources.merged_table import MergedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

# Skip the sort by partition column unless a write task encounters a second partition value.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True)
class Report:
    """Maintenance results. ``obsolete`` lists unused paths from earlier runs, left in place."""

    before: StorageUsage
    after: StorageUsage
    combined: list[str]
    obsolete: list[str]


def run(
    table: MergedTable, target_file_bytes: int = TARGET_FILE_BYTES, keep: int = 1
) -> Report:
    """Compact each partition's small files, then expire all but the latest ``keep`` commits.

    A partition is rewritten only if that at least halves its file count, so the job is idempotent.
    The new files are committed atomically, so an interruption cannot cause data loss.
    """
    if target_file_bytes < 1:
        raise ValueError(
            f"the target file size must be positive, not {target_file_bytes}"
        )
    before = filesystem.get_storage_usage(table.spark, [table.folder])
    target_file_counts = {}
    for partition_value, folders in table.partitions().items():
        usage = filesystem.get_storage_usage(table.spark, folders)
        if usage.files >= 2 * (n_files := math.ceil(usage.bytes / target_file_bytes)):
            target_file_counts[partition_value] = n_files
    if target_file_counts:
        _compact_partitions(table, target_file_counts)
    obsolete = table.expire(keep)
    after = filesystem.get_storage_usage(table.spark, [table.folder])
    log.info("%d files of %d bytes before, %d files of %d bytes after", *before, *after)
    return Report(before, after, list(target_file_counts), obsolete)


def _compact_partitions(table: MergedTable, file_counts: dict[str, int]) -> None:
    """Rewrite each partition into at most the given number of files.

    Each output file is written by its own task, which streams rows without buffering them.
    """
    partition_value = (
        F.col(table.partition_by).cast("string") if table.partition_by else F.lit("all")
    )
    task_ranges = list(
        map(
            list, zip(accumulate(file_counts.values(), initial=0), file_counts.values())
        )
    )
    task_range = F.map_from_arrays(F.lit(list(file_counts)), F.lit(task_ranges))[
        partition_value
    ]
    first_task_id = task_range[0]
    n_files = task_range[1]
    df = table.read(file_counts)
    bucket = F.pmod(F.xxhash64(*df.columns), n_files).cast("int")
    # The lookup misses nulls and values that are escaped in folder names, so fall back to a hash.
    task_id = F.coalesce(first_task_id + bucket, F.hash(partition_value))
    with settings(table.spark, _CONCURRENT_WRITER_CONF):
        table.commit(None, df.repartitionById(sum(file_counts.values()), task_id))
