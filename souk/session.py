"""Spark session settings shared by jobs, tests and the command line.

Every job in this package only uses built-in Spark operators, so the settings here are the
ones that decide plan quality at scale: adaptive execution (runtime coalescing, skew-join
splitting, runtime broadcast only when the measured side is small), UTC as the session time
zone (all commerce timestamps are UTC wall clock) and ANSI casting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "souk",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with this package's settings.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to roughly input bytes / 128 MB; adaptive execution then
    coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to a session created elsewhere."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def as_they_end(spark: SparkSession, jobs: Iterable[Callable[[], Result]], at_once: int = 4) -> Iterator[Result]:
    """Results of Spark jobs that do not need each other, ``at_once`` of them running together.

    One small job after the other leaves most of a cluster idle while it is planned and while its
    last task ends.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        for job in as_completed([pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]):
            yield job.result()


def ensure_checkpoint_dir(spark: SparkSession, default_root: str) -> str:
    """Use the session's checkpoint folder, or ``default_root`` only when none is set."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(default_root)
    return spark.sparkContext.getCheckpointDir()
