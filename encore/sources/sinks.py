"""Writing tables: Parquet folders, catalog tables and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Write modes of the table sink and the Spark save modes they stand for.
WRITE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def save_mode(if_exists: str) -> str:
    try:
        return WRITE_MODES[if_exists]
    except KeyError:
        raise ValueError(f"if_exists must be one of {sorted(WRITE_MODES)}, not {if_exists!r}")


def write_table(df: DataFrame, path: str, if_exists: str = "replace",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``: ``fail``, ``replace`` or ``append``.

    Append matches columns by name. A plan that reads ``path`` cannot replace it;
    write to a new folder instead.
    """
    w = df.write.mode(save_mode(if_exists))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_catalog_table(df: DataFrame, table: str, if_exists: str = "replace") -> None:
    """Write ``df`` as a table of the session catalog (``saveAsTable``)."""
    df.write.mode(save_mode(if_exists)).saveAsTable(table)


def write_jdbc(df: DataFrame, url: str, table: str, if_exists: str = "replace",
               properties: dict | None = None) -> None:
    """Write ``df`` to a database table over JDBC (the driver jar must be on the classpath)."""
    df.write.jdbc(url, table, mode=save_mode(if_exists), properties=properties or {})


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict | None = None) -> DataFrame:
    """Run a SQL query inside a database over JDBC and return its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
