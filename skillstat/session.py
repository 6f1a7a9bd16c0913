"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, AQE for runtime re-planning
# (partition coalescing, skew-join splitting and size-checked broadcasts).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "skillstat", extra: dict | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that every executor can
    reach; jobs write intermediate tables and outputs below it.  Only when it
    is unset in local mode (a laptop run or a test) a private folder is
    created and registered as the checkpoint directory; on a cluster an unset
    setting is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0] if _is_spark_subdir(current) else current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage: jobs write "
                         "their tables and outputs below it")
    local = tempfile.mkdtemp(prefix="skillstat-")
    sc.setCheckpointDir(local)
    return local


def _is_spark_subdir(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder to the given path.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs that run Python on executors (HTML parsing, ZIP reading, file
    writers) need ``skillstat`` there.  When it is not installed on the
    cluster, a zip of the package is added once per application with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="skillstat-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "skillstat"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="skillstat")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
