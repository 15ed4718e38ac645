"""Input files of a growing feed, and the state that belongs to them.

State built from a feed stays where it is while files are added.  Its folder
records the files it was built from; once one of them is gone or changed, the
state no longer fits the feed and a new folder is begun.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from neighborly.sources.tables import _fs


def data_files(spark: SparkSession, path: str) -> set[str]:
    """The data files of a Parquet table, each as ``path|bytes|modification time``."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return set()
    found = set()
    listing = fs.listFiles(hpath, True)
    while listing.hasNext():
        status = listing.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.add(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return found


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_files(spark: SparkSession, files: set[str], like: DataFrame) -> DataFrame:
    """The rows of some of a table's files, with the columns of ``like``."""
    if not files:
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(*sorted(name.rsplit("|", 2)[0] for name in files))


def write_names(spark: SparkSession, names: set[str], path: str) -> None:
    spark.createDataFrame([(name,) for name in sorted(names)], "value string").write.mode("append").text(path)


def read_names(spark: SparkSession, path: str) -> set[str]:
    fs, hpath, _ = _fs(spark, path)
    return {row.value for row in spark.read.text(path).collect()} if fs.exists(hpath) else set()


def state_location(spark: SparkSession, base: str, feed: str) -> str:
    """The folder below ``base`` for state built from ``feed``; the same while files are only added."""
    home = f"{base}/{hashlib.sha1(feed.encode()).hexdigest()[:16]}"
    present = data_files(spark, feed)
    fs, hpath, _ = _fs(spark, home)
    names = sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []
    known = [f"{home}/{name}" for name in names]
    if known:
        recorded = read_names(spark, f"{known[-1]}/files")
        if recorded and recorded <= present:
            if recorded < present:
                write_names(spark, present - recorded, f"{known[-1]}/files")
            return known[-1]
    begun = f"{home}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    write_names(spark, present, f"{begun}/files")
    return begun
