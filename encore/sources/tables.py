"""Reading the stored source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table (``plays``, ``track_catalog``, ...) with its declared schema.

    Declaring the schema skips inference; Parquet still prunes columns and
    pushes filters down to the scan.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def balance_scan(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when the files arrive in fewer splits than cores.

    A Parquet row group cannot be split, so a table stored as a few large row
    groups would run every per-row expression in a handful of tasks. Only then
    are rows dealt round-robin to ``defaultParallelism`` partitions; a large
    table read from many files already has enough splits and is left alone.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Sources:
    """Lazy access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)
