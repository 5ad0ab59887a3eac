"""Spark session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Session settings the jobs are written for: UTC calendar logic, adaptive
# execution (runtime re-planning, partition coalescing, skew-join splitting),
# and streaming state kept in RocksDB (off the JVM heap, spilled to local
# disk, checkpointed) rather than in executor memory. The driver keeps the plans
# of a few finished queries only: those of 50-column tables are long, and a
# thousand of them, Spark's default, can fill a small driver in a long session.
DEFAULT_CONF = {
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
    "spark.ui.retainedTasks": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "kennel",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the package's defaults applied."""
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
    ensure_checkpoint_dir(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, taking it from the session settings.

    On a cluster the folder must be shared storage named by spark.checkpoint.dir;
    only a local-mode session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kennel-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running "
            "jobs that number rows or cut lineage"
        )
    return sc.getCheckpointDir()


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Folder holding everything built from source_dir: runs, pointers and loads.

    Under the setting spark.kennel.outputRoot when present, else under the
    session's warehouse directory, which a cluster shares as Spark's own tables
    are there; either way in a subfolder named after the source folder, so
    different sources never share a table.
    """
    base = spark.conf.get("spark.kennel.outputRoot", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/kennel"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{digest}"


_SCOPE: ContextVar[list[str] | None] = ContextVar("kennel_scratch", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the checkpoint folder for an intermediate table.

    Inside a ``scratch_scope`` the folder is removed when the scope ends.
    """
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/kennel-{purpose}-{uuid.uuid4().hex}"
    made = _SCOPE.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders made inside the block once it ends.

    Only folders named by scratch_path within this block are touched: neither
    those of jobs in other threads, nor a path from an argument or a setting.
    """
    made: list[str] = []
    token = _SCOPE.set(made)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for path in made:
            remove_scratch(spark, path)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete one folder that scratch_path named in this run."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
