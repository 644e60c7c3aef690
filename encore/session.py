"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Written tables, streaming checkpoints and lineage cuts all live below it,
    so every executor can read what another wrote. When the setting is unset
    and the session runs in local mode (one machine, as in tests), a fresh
    temporary folder is chosen once per application and registered as the
    checkpoint folder; on a cluster an unset setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="encore-")
    sc.setCheckpointDir(os.path.join(path, "rdd"))
    _LOCAL_DIRS[app] = path
    return path


def model_dir(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder of the written analysis tables.

    ``encore.model.dir`` when set; otherwise a folder below the shared folder,
    one per source folder, so jobs over different sources never overwrite
    each other's tables.
    """
    explicit = spark.conf.get("encore.model.dir", None)
    if explicit:
        return explicit.rstrip("/")
    base = f"{shared_dir(spark)}/encore/model"
    if source_dir is None:
        return base
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{key}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run's intermediate tables."""
    return f"{shared_dir(spark)}/encore/scratch/{name}-{uuid.uuid4().hex[:12]}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: set the RDD checkpoint folder if it is unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/encore/rdd")


def scale_settings(input_bytes: int, executor_cores: int, executors: int,
                   target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` of Parquet.

    Shuffle partitions follow the cores, four tasks to each, because the blocks
    of a shuffle grow with map tasks times partitions; adaptive execution
    coalesces small partitions and splits skewed ones at runtime. Scans read
    splits of ``target_partition_bytes``, larger ones from very large inputs.
    Apply them when building the session (most are read at startup).
    """
    cores = max(1, executor_cores * executors)
    split = max(target_partition_bytes, min(input_bytes // (16 * cores), 1 << 30))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(4 * cores),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
    }


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a plan reads the same intermediate several times (Spark would
    otherwise recompute it per use, scans and shuffles included) and where
    iterations or model fitting reread their input. A lost executor reloads the
    checkpoint rather than recomputing the plan behind it.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
