"""Stream sources, checkpoint locations and idempotent per-batch sinks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import __version__
from encore.schemas import SOURCE_SCHEMAS
from encore.session import shared_dir


def stream_home(spark: SparkSession, name: str, source_dir: str) -> str:
    """Stable folder for one streaming job over one source: checkpoint and outputs.

    The same job over the same source resumes from its checkpoint after a stop;
    another source or library version gets its own folder.
    """
    key = hashlib.sha1(f"{source_dir.rstrip('/')}|{__version__}".encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/encore/streams/{name}-{key}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, source_dir: str, table: str,
                      max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """A source table as a stream of rows.

    ``<source_dir>/<table>.parquet`` may be a folder of part files, to which
    new files are added as data arrives, or a single file. ``max_files`` caps
    the files per micro-batch, ``max_bytes`` their size; only one may be given.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``_batch=<id>`` folder, replacing any earlier attempt.

    A batch replayed after a failure rewrites the same folder, so each batch's
    rows land exactly once.
    """
    df.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")


def latest_versions(spark: SparkSession, path: str, keys: list[str], columns: list[str],
                    schema: str, live: str | None = None) -> DataFrame:
    """Current rows of a change table: per key the version from the latest batch.

    ``schema`` is the DDL of the change rows (without ``_batch``), used when no
    batch has been written yet. With ``live``, keys whose latest version has
    ``live`` false are removed.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    changes = spark.read.parquet(path)
    rest = [c for c in columns if c not in keys] + ([live] if live else [])
    cur = (changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("_batch")).alias("_r"))
           .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]))
    if live:
        cur = cur.where(F.col(live)).drop(live)
    return cur.select(*columns)


def run_available(query_builder) -> None:
    """Start a streaming query that processes everything available, then stops."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise err
