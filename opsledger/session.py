"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.opsledger.workspace"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Size of the batches in which whole texts go to Python workers.
BATCH_BYTES = 8 << 20

# Settings the jobs are written for: ANSI SQL, UTC session time, adaptive query
# execution (runtime broadcast of small join sides, skew-join splitting and
# partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "opsledger",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def workspace(spark: SparkSession) -> str:
    """Shared folder where jobs write table versions, side outputs and progress.

    Taken from ``spark.opsledger.workspace`` when set, else a subfolder of the
    cluster's ``spark.checkpoint.dir``.  Only a local-mode session with neither
    setting gets a fresh temporary folder; a cluster session must name one,
    because executors on other hosts cannot see a machine-local folder.
    """
    chosen = _conf(spark, WORKSPACE_CONF)
    if chosen:
        return chosen.rstrip("/")
    checkpoint_dir = _conf(spark, "spark.checkpoint.dir")
    if checkpoint_dir:
        chosen = checkpoint_dir.rstrip("/") + "/opsledger"
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir or spark.opsledger.workspace to a shared folder")
        chosen = tempfile.mkdtemp(prefix="opsledger-")
        spark.sparkContext.setCheckpointDir(chosen + "/checkpoints")
    spark.conf.set(WORKSPACE_CONF, chosen)
    return chosen


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from :func:`workspace` when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = workspace(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def limit_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of at most about ``BATCH_BYTES``, unless the session sets a size.

    Spark's own batches of whole texts are several times as large.  Every running task holds some
    of them outside the JVM's heap and in its Python worker, and neither gives that memory back."""
    if not _conf(spark, BATCH_BYTES_CONF):
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def run_together(jobs: Iterable[Callable]) -> list:
    """Run jobs that don't need each other's results at the same time; returns their results in order.

    Steps of one that have few tasks then leave no cores idle."""
    jobs = list(jobs)
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        return [started.result() for started in [pool.submit(job) for job in jobs]]
