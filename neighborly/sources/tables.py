"""Reading the input tables and publishing stored tables atomically.

A stored table is a folder of versions.  Each run writes a new version folder
with Spark's ordinary Parquet writer; the version becomes visible only when
the writer's ``_SUCCESS`` marker appears, which happens after the job commit.
Readers always take the newest committed version, so a stopped run leaves the
previous table readable and a half-written one is never seen.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "versions"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet input table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Committed version folders of a stored table, oldest first."""
    fs, hpath, jvm = _fs(spark, f"{table_path.rstrip('/')}/{VERSIONS}")
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                found.append(child.toString())
    return sorted(found)


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return versions[-1] if versions else None


def read_stored(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the newest committed version of a stored table."""
    version = latest_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no committed version of the table at {table_path}")
    return spark.read.parquet(version)


def publish(
    df: DataFrame, table_path: str, partition_by: list[str] | None = None, suffix: str = ""
) -> str:
    """Write ``df`` as a new version of the stored table and return its folder.

    The version name starts with the commit time in milliseconds, so versions
    sort by time; a random part keeps concurrent writers apart, and
    ``suffix`` lets a caller record what the version covers.
    """
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}{suffix}"
    target = f"{table_path.rstrip('/')}/{VERSIONS}/{version}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def publish_and_read(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` and return a DataFrame over the committed version."""
    spark = df.sparkSession
    target = publish(df, table_path, partition_by)
    return spark.read.parquet(target)
