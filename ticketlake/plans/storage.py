"""Small helpers for paths on the cluster's file system.

Existence checks go through the Hadoop file system of the session, so
they work for any URI the cluster can read, not just local paths.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def escaped(path: str) -> str:
    """A path that stands for itself where Spark expects a pattern."""
    return re.sub(r"([\\\[\]{}*?,])", r"\\\1", path)


@contextmanager
def _session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def few_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this, Spark looks up many named files in one task per core instead of one per file."""
    return _session_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)


@contextmanager
def small_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark joins shuffled partitions only up to 4 MB, and splits those of a hot key above 8 MB.

    For rows of a few numbers, which take far more memory than their shuffled size
    while several joins of one task sort them."""
    with _session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m"):
        with _session_setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8m"):
            yield


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When a session on a single machine names none, a work folder below its
    warehouse directory is used; on a cluster that is an error, as executors
    might each write to a disk of their own."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    d = f"{warehouse.rstrip('/')}/_ticketlake_work"
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when missing)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(st.getPath().getName()) for st in fs.listStatus(p)]


def materialize(df: DataFrame, tag: str = "step") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, but the result is a
    file relation with real size statistics, so joins planned on it are
    sized correctly (a checkpointed RDD has none, and estimates over many
    joined checkpoints grow without bound). The folder goes when the session's
    process ends."""
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/ticketlake-{tag}-{uuid.uuid4().hex}"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_attempt(df: DataFrame, folder: str, fmt: str = "parquet", version: int = 0) -> str:
    """Write ``df`` to a new ``<folder>/attempt=<id>`` and return its path.

    Nothing existing is replaced: a retried step writes a second attempt,
    and readers take one completed attempt (with Spark's ``_SUCCESS``
    marker) per folder, see :func:`completed_attempts`. Content that corrects an
    earlier one has a higher ``version``, which readers prefer."""
    corrected = f"v{version:06d}-" if version else ""  # sorts after the ids, which are hexadecimal
    path = f"{folder.rstrip('/')}/attempt={corrected}{uuid.uuid4().hex}"
    df.write.format(fmt).save(path)
    return path


def find_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Paths below ``root`` that match a pattern, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{escaped(root.rstrip('/'))}/{pattern}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(found.getPath()) for found in fs.globStatus(path) or [])


def completed_attempts(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """One completed attempt path of the highest version per ``<root>/<prefix>*`` folder, found in one listing."""
    done = {}
    for marker in find_paths(spark, root, f"{prefix}*/attempt=*/_SUCCESS"):
        folder, attempt, _ = marker.rsplit("/", 2)
        done[folder] = f"{folder}/{attempt}"
    return list(done.values())
