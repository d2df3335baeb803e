"""Spark session settings and shared working folders.

Jobs that write (bronze tables, CSV exports, stream checkpoints) need a folder every executor
can reach. The cluster names one in ``spark.checkpoint.dir``; :func:`shared_dir` reads it from
the session and only falls back to a fresh local folder when the setting is absent, which is
the case for tests and single-machine runs.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI casts (bad input must use try_*),
# adaptive execution with skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cadence",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` applied.

    ``shuffle_partitions`` should follow the data size: about one partition per 128-256 MB of
    shuffled data on a cluster, about the core count on one machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="cadence-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of job ``name``."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df):
    """Rebalance ``df`` over the cluster's cores when it arrives in fewer partitions than that
    (e.g. one large unsplittable file), so CPU-heavy per-row work that follows runs in
    parallel. Inputs already split finely enough are returned unchanged, with no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python in tasks (grouped pandas work) need the package on the executors.
    When it is not installed there, a zip of it is added to the application with
    ``addPyFile`` - what ``spark-submit --py-files`` does - and Spark ships it to every
    executor. The zip goes to the shared folder when that is a local path, else next to the
    driver, from where Spark serves it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = run_dir(spark, "pyfiles")
    folder = target.removeprefix("file:") if "://" not in target or target.startswith("file:") else None
    folder = folder or tempfile.mkdtemp(prefix="cadence-pyfiles-")
    archive = shutil.make_archive(os.path.join(folder, "cadence"), "zip", os.path.dirname(package), "cadence")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
