"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session options that suit the jobs.
# * Adaptive execution re-plans joins at run time: it broadcasts a side only once its
#   actual size is known to be small, and otherwise splits skewed partitions of the
#   streamed side.  Every join whose key can be hot (seller, product, zip prefix,
#   order) keeps the large, possibly skewed table on that side.
# * Shuffle partitions: set spark.sql.shuffle.partitions high (for ~100 TB inputs on
#   the order of 10,000-20,000) and let coalescing merge small ones towards the
#   advisory size; 256 MB input splits keep scan tasks in memory.
# * Zone-less timestamps keep every day 86,400 seconds long; the UTC session zone
#   keeps any zoned value stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


class CheckpointDirMissing(RuntimeError):
    """Raised when a job needs durable scratch space and none is configured."""


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage with ``DataFrame.checkpoint`` or keep streaming state need a
    folder every executor can reach.  The folder comes from the session; it is set on
    the SparkContext as well so that ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/parcelscope/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _located(spark: SparkSession, path: str):
    """The Hadoop file system that Spark itself uses for ``path``, and the path in it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def is_file(spark: SparkSession, path: str) -> bool:
    fs, target = _located(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _located(spark, path)
    return fs.exists(target)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a file or folder a new path on the same file system; the new path must be free."""
    fs, target = _located(spark, path)
    if exists(spark, new_path) or not fs.rename(target, _located(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


def parent_exists(spark: SparkSession, path: str) -> bool:
    """Whether the folder that is to hold ``path`` exists."""
    fs, target = _located(spark, path)
    return fs.exists(fs.makeQualified(target).getParent())


def written_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark has written completely."""
    fs, target = _located(spark, path)
    inside = fs.listStatus(target) if fs.exists(target) else []
    done = lambda folder: fs.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
    return [x.getPath().getName() for x in inside if x.isDirectory() and done(x.getPath())]


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds; only for what the caller wrote in the same run."""
    fs, target = _located(spark, path)
    fs.delete(target, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder, and the folders above it, where Spark would write it."""
    fs, target = _located(spark, path)
    fs.mkdirs(target)


def build_session(app_name: str = "parcelscope", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` and the web UI off.

    On a cluster pass ``spark.checkpoint.dir`` (shared storage) in ``conf``; it is
    read by every job that cuts lineage or keeps streaming state.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
