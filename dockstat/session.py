"""Session settings and shared working folders.

Jobs that write intermediate or output folders (checkpoints, CSV exports,
model folders, landed tables) place them under the shared folder the cluster
names in ``spark.checkpoint.dir``.  The folder is read from the session; a
caller that has none configured (a test, a laptop run) sets one with
:func:`ensure_work_root` before running such a job.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Raised when jobs change what they keep between runs, so that none goes on
# from tables and checkpoints of another layout.
LAYOUT = 2

# Settings every job relies on: AQE re-plans joins and shuffle partition
# counts from runtime statistics (broadcasting a side only when its measured
# size is under the threshold, splitting skewed partitions otherwise).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoint files of a run are removed by Spark once nothing refers to
    # them; outputs of jobs are kept.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "dockstat",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect.

    The master and the number of shuffle partitions are those that the
    application was submitted with, unless given here.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, which ``spark.checkpoint.dir``
    names.  A local session without one uses its table warehouse; on a
    cluster that folder could be one machine's own, so the job stops."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_dockstat_work"
    return root.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Whether all tasks run in the driver's own process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def ensure_work_root(spark: SparkSession, fallback: str) -> str:
    """Use the configured shared folder, or set ``fallback`` when none is set."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set(CHECKPOINT_DIR_KEY, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder under the shared root for one job's outputs.

    With ``fresh`` the folder gets a unique suffix, so that a run never
    reuses (or has to delete) what an earlier run left behind.
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{work_root(spark)}/dockstat/{name}{suffix}"


def keyed_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A job folder for one input folder: reruns over the same input find
    their earlier output and checkpoints, other inputs get their own."""
    key = hashlib.md5(f"{LAYOUT}:{tables_dir.rstrip('/')}".encode("utf-8")).hexdigest()[:12]
    return job_folder(spark, f"{name}/{key}")


def run_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A new folder for one run of a job over one input folder; earlier
    runs' folders beside it are left as they are."""
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    return f"{keyed_folder(spark, name, tables_dir)}/run-{stamp}"
