"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.session import overriding
from holdings_spark.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Stager = Callable[..., DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
            )
        shared_dir = f"{tempfile.gettempdir()}/holdings-{uuid.uuid4().hex}"
        Folder(spark, shared_dir).create_temporary()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(
    df: DataFrame, compression: str = "snappy", partition_by: str | None = None
) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that is deleted on application exit.

    Best for lookup tables and frequently read results: the optimizer gets accurate size statistics,
    and downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "staged"))
    folder.create_temporary()
    return _write(df, folder.path, compression, partition_by)


def stage_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Stage ``df`` bucketed by ``key``, so that joins and aggregations on it avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"staged_{uuid.uuid4().hex}"
    folder = Folder(spark, new_scratch_path(spark, "staged"))
    folder.create_temporary()
    writer = df.write.bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(
        table_name, format="parquet", path=f"{folder.path}/rows", compression="zstd"
    )
    # Bucketed scans need a catalog table. The DataFrame's bucket spec and files survive the DROP.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like ``stage`` whose tables are deleted when the block exits.

    Within the block, shuffle files are also deleted as soon as their action finishes, so a
    multi-step job only needs enough disk space for its largest step.
    """
    folder = Folder(spark, new_scratch_path(spark, "staged"))
    cleanup = folder.create_temporary()

    def stage_scoped(df: DataFrame, compression: str = "snappy") -> DataFrame:
        return _write(df, f"{folder.path}/{uuid.uuid4().hex}", compression)

    try:
        with overriding(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield stage_scoped
    finally:
        cleanup()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Faster than ``stage`` to write and fully scan."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _write(
    df: DataFrame, path: str, compression: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(
        path, mode="append", partitionBy=partition_by, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
