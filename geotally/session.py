"""Session helpers: a local session for tools and tests, and the shared work folder.

Jobs that write intermediate tables, checkpoints or results put them under the
folder the cluster names in ``spark.checkpoint.dir``.  On a local master with no
such setting, a fresh folder is made and registered, so that tests and single
machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(master: str = "local[*]", partitions: int = 8, app: str = "geotally") -> SparkSession:
    """Return a local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local master without that setting gets a new folder of its
    own; on a cluster the setting is required, because a machine-local folder
    would not survive the loss of an executor.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="geotally-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unique folder path under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(tables: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return f"{tables.rstrip('/')}/{name}.parquet"
