"""Session helpers: configuration that the jobs rely on, and the shared folder
for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. Adaptive execution re-plans joins and coalesces
# shuffle partitions from runtime sizes; UTC keeps lineage timestamps and
# date arithmetic independent of the machine's zone.
#
# Broadcasts are decided only on measured sizes: the planner's estimate
# (from compressed file sizes, before filters and aggregations) is switched
# off, and adaptive execution broadcasts a join side only when the shuffle
# statistics it measured at runtime are under 10 MB. Sides with a proven
# bound (top-n results, the calendar, one-row aggregates) carry an explicit
# broadcast hint instead.
DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "storeline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streams keep their checkpoints there and jobs write intermediate tables
    there, so that both survive the loss of an executor. Only a local session
    may leave it unset; it then gets a temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
        value = tempfile.mkdtemp(prefix="storeline-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def ensure_shared_dir(spark: SparkSession, default: str) -> str:
    """Use ``spark.checkpoint.dir`` if set, else set it to ``default``."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        spark.sparkContext.setCheckpointDir(default)
        try:
            spark.conf.set("spark.checkpoint.dir", default)
        except Exception:  # a core setting may be read-only at runtime; the context keeps it
            pass
        value = spark.sparkContext.getCheckpointDir() or default
    return value.rstrip("/")


def checkpointed(table: DataFrame) -> DataFrame:
    """``table`` as written to the shared folder, for steps that read it many times."""
    context = table.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(table.sparkSession))
    return table.checkpoint()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's tables."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


@contextmanager
def few_listing_tasks(spark: SparkSession, tasks: int = 64) -> Iterator[None]:
    """List the files of streams that run meanwhile in a few tasks.

    By default Spark starts a task per file, up to 10,000, each time a stream
    starts or resumes. For thousands of small files that takes longer than reading them.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, tasks)
    try:
        yield
    finally:
        spark.conf.set(key, before)
