"""Session settings and the shared work folder.

Jobs that write intermediate or final tables (streams, exports, cleaned
versions) put them under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor. Only a
local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "scour", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with the settings the library is tuned for.
    ``checkpoint_dir`` becomes ``spark.checkpoint.dir`` (a core setting that
    cannot change once the session runs)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    set on the context). When neither is set on a local master, one new
    temporary folder per application is used and made the checkpoint folder;
    on a cluster that is an error, since a machine-local folder would not be
    shared by the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="scour-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def new_output_path(spark: SparkSession, name: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_path(spark: SparkSession, name: str, table: str) -> str:
    """The folder where job ``name`` keeps its progress on the stored table at
    path ``table``: the same on every run, so that a stopped job resumes.

    Files added to a table continue its progress. A table written anew has
    another oldest file, so work on it starts afresh."""
    files = spark.read.format("binaryFile").load(table).select("path", F.unix_micros("modificationTime").alias("written"), "length")
    oldest = files.orderBy("written", "path").first()
    tag = hashlib.sha256(repr((table, oldest and tuple(oldest))).encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), f"{name}-{tag}")


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df``, a small table in few partitions.

    Unless the session lets Spark choose the partitions of a kept table, one that comes
    out of a shuffle has as many as the session's shuffles, and every later step runs a
    task for each of them, however small the table is."""
    df.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read a stored Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))
