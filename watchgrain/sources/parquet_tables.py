"""Read and write plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchgrain.sources import filesystem


def overwrite_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` and read it back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_or_empty(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a table with columns in schema order, or return an empty DataFrame if it is missing."""
    empty_df = create_empty_df(spark, schema)
    if not filesystem.exists(spark, folder):
        return empty_df
    return spark.read.schema(schema).parquet(folder).select(*empty_df.columns)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)
