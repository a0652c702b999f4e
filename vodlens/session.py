"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Every date and hour in the reports is a UTC calendar date or hour.
SESSION_TIME_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on.

    Hours and dates of ``start_time`` depend on the session zone, so every job
    calls this first.  Adaptive query execution coalesces small shuffle
    partitions, converts joins to broadcast when a side turns out small at run
    time and splits skewed join partitions; it is on by default and we only
    make sure nobody switched it off.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Top-n rankings drop rows before the shuffle for larger n, too.
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "1000000")
    # Years of daily sketches stay in hash maps instead of sorting the input.
    spark.conf.set("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "4096")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-owned tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``).  Only a ``local`` master, where one
    machine runs every task, falls back to a new scratch folder; on a
    cluster a machine-local folder is invisible to the other executors and
    vanishes with them, so the job fails instead.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        # One machine runs every task, so its own scratch folder is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vodlens-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store or HDFS path)"
        )
    return folder.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/vodlens/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under :func:`shared_dir`.

    The context's checkpoint folder is left alone when it is set; otherwise
    it is pointed at the session's shared folder (never a local one).
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


@contextmanager
def tidy_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of every query started inside as soon as it ends.

    Otherwise they stay until the driver collects its garbage, and a job of
    many steps fills the executors' disks with files that nothing reads any
    more.  Meant for queries that store their result; running the same
    DataFrame object a second time has to shuffle anew.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_together(steps: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent steps as concurrent Spark jobs; raise the first error.

    Each step is submitted from its own thread, so Spark schedules their
    jobs side by side instead of one after another.  Every step runs to its
    end; if any failed, the first failure (in the given order) is raised
    after all have finished, so no write is left half-watched.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(steps)))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
    results, errors = {}, []
    for name, future in futures.items():
        error = future.exception()
        if error is None:
            results[name] = future.result()
        else:
            errors.append(error)
    if errors:
        raise errors[0]
    return results
