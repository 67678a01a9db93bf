"""Exactly-once results from ``foreachBatch``.

``foreachBatch`` may run a micro-batch again after a failure. Each batch
writes into its own folder ``batch=<id>/attempt=<uuid>``; Spark's committer
adds ``_SUCCESS`` only when the write completes, so a batch counts once: its
first completed attempt. A rerun of a committed batch writes nothing, and
readers see only committed attempts. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _list(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def _done(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id to the folder of its first completed attempt."""
    out = {}
    for b in _list(spark, root):
        name = b.rstrip("/").rsplit("/", 1)[-1]
        if not name.startswith("batch="):
            continue
        done = [a for a in _list(spark, b) if _done(spark, a)]
        if done:
            out[int(name.split("=", 1)[1])] = done[0]
    return out


def write_batch(spark: SparkSession, df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch is committed;
    True when written."""
    if batch_id in committed(spark, root):
        return False
    df.write.mode("errorifexists").parquet(f"{root}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")
    return True


def read_committed(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of all committed batches (those below ``before`` when given), with
    the number of their batch as ``batch``."""
    paths = [p for b, p in sorted(committed(spark, root).items()) if before is None or b < before]
    schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).drop("attempt")
