"""Readers for input tables."""

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.schemas import SCHEMAS, build_empty_query
from holdings_spark.sources.folders import Folder
from holdings_spark.sources.store import Store


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory.

    ``data_dir`` either contains ``<table>.parquet`` (a file or a directory, optionally partitioned)
    or is the output location of a job that published the table.
    """
    folder = Folder(spark, data_dir)
    if folder.contains(f"{table}.parquet"):
        return spark.read.schema(SCHEMAS[table]).parquet(
            f"{folder.path}/{table}.parquet"
        )
    return Store(spark, data_dir).read(table)


def create_empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return spark.sql(build_empty_query(SCHEMAS[table]))
