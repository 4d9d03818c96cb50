"""Publish a result to both CSV and a database table."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from watchgrain.sources.csv_files import write_csv
from watchgrain.sources.database import Database

log = logging.getLogger(__name__)


def publish(
    materialized_df: DataFrame,
    header: Mapping[str, str],
    folder: str,
    database: Database | None,
    table: str,
    mode: str = "overwrite",
    single_file: bool = False,
) -> DataFrame:
    """Write the columns in ``header`` under their published names, and return the input DataFrame.

    The input must already be materialized, so that both outputs get the same rows from one
    computation and bad input fails the job before existing outputs are overwritten.
    """
    published = materialized_df.select(*header).toDF(*header.values())
    write_csv(published, folder, single_file)
    log.info("wrote %s", folder)
    if database is not None:
        n_rows = materialized_df.count()
        if mode == "overwrite":
            database.replace(published, table, n_rows)
        else:
            database.write(published, table, mode)
        log.info("wrote %d rows to the table %s (%s)", n_rows, table, mode)
    return materialized_df
