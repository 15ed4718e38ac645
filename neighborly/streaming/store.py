"""Idempotent micro-batch sinks on plain Parquet folders.

Two table shapes serve the streaming jobs:

* an **append log**: one part folder per micro-batch, named by batch id plus a
  random attempt tag.  A part counts only once committed (``_SUCCESS``), and
  readers take one committed attempt per batch id, so a replayed batch adds
  nothing and a crashed write is never read;
* a **versioned table**: each batch publishes a full new version tagged with
  its batch id; readers take the committed version with the highest id, and a
  batch that finds its own version committed skips its work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from neighborly.sources.tables import _fs, committed_versions, publish

PARTS = "parts"


def _batch_of(path: str, marker: str) -> int:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return int(name.split(marker, 1)[1][:12])


def committed_parts(spark: SparkSession, log_path: str) -> dict[int, str]:
    """One committed part folder per batch id."""
    fs, hpath, jvm = _fs(spark, f"{log_path.rstrip('/')}/{PARTS}")
    if not fs.exists(hpath):
        return {}
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        child = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            found.setdefault(_batch_of(child.toString(), "batch="), child.toString())
    return found


def append_part(df: DataFrame, log_path: str, batch_id: int) -> bool:
    """Append ``df`` as the part of ``batch_id``; False if already committed."""
    spark = df.sparkSession
    if batch_id in committed_parts(spark, log_path):
        return False
    target = f"{log_path.rstrip('/')}/{PARTS}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    return True


def read_log(spark: SparkSession, log_path: str, schema, before: int | None = None) -> DataFrame:
    """All committed parts (optionally only batches before ``before``)."""
    parts = [p for b, p in sorted(committed_parts(spark, log_path).items()) if before is None or b < before]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def latest_batch_version(spark: SparkSession, table_path: str) -> tuple[int, str] | None:
    versions = [v for v in committed_versions(spark, table_path) if "-batch" in v]
    if not versions:
        return None
    best = max(versions, key=lambda v: (_batch_of(v, "-batch"), v))
    return _batch_of(best, "-batch"), best


def publish_batch_version(df: DataFrame, table_path: str, batch_id: int) -> str:
    return publish(df, table_path, suffix=f"-batch{batch_id:012d}")


def read_latest(spark: SparkSession, table_path: str, schema) -> DataFrame:
    latest = latest_batch_version(spark, table_path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest[1])
