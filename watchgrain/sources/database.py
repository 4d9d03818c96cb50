"""Read and write tables in a JDBC database, such as the MySQL instance behind a dashboard."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_MAX_OVERWRITE_ATTEMPTS = 3


class RowCountError(RuntimeError):
    """Raised when a table's row count does not match the number of rows written."""


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    ``properties`` are Spark's JDBC options (``user``, ``password``, ``batchsize``, ...). They and
    the URL may contain secrets, so both are excluded from ``repr``. ``max_connections`` prevents a
    large cluster from opening a connection per task.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        """Write ``df`` in batches, committing each partition in a single transaction."""
        options = {"batchsize": "10000", "numPartitions": str(self.max_connections)}
        df.write.jdbc(self.url, table, mode, {**options, **self.properties})

    def replace(self, df: DataFrame, table: str, expected_count: int) -> None:
        """Overwrite the table and validate its row count, retrying on a mismatch.

        If an executor is lost just after committing, Spark retries its task and inserts duplicate
        rows. Counting the rows in the database detects this, and the table is then rewritten.
        """
        for _ in range(_MAX_OVERWRITE_ATTEMPTS):
            self.write(df, table)
            if (actual_count := self.count(df.sparkSession, table)) == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise RowCountError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        count_df = self.read(
            spark, f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
        )
        return int(count_df.first()[0])

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table over a single connection, for spot checks of published data."""
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))
