"""Spark session settings and the shared storage folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: UTC time, adaptive execution
# with skew splitting, and no web server.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "neighborly",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Folder below the storage root for state that later runs resume from (stored
# tables that merges and refreshes build on, stream progress).  It changes
# whenever the format of that state changes, so a run never resumes from
# state written in another format.
STATE_LAYOUT = "state-v8"


def state_root(spark: SparkSession) -> str:
    """Where resumable state lives: below the storage root, by layout."""
    return f"{storage_root(spark)}/{STATE_LAYOUT}"


STORAGE_SETTING = "spark.neighborly.storage"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    It is the folder in ``spark.neighborly.storage``, or else the one that the
    cluster names in ``spark.checkpoint.dir``.  A session on one machine that
    sets neither uses ``neighborly`` below its warehouse folder.  On a cluster
    that folder may not be shared, so there the setting is required.
    """
    root = spark.conf.get(STORAGE_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {STORAGE_SETTING} or spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/neighborly"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh location below the shared folder for one run's table."""
    return os.path.join(storage_root(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")
