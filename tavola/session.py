"""Spark session settings and shared storage locations.

The settings here are the ones the analyses rely on at scale: adaptive query
execution (runtime coalescing of small shuffle partitions, skew-join splitting,
runtime broadcast of small join sides), wall-clock timestamps without a zone,
and no web UI.  Jobs never pick a machine-local folder: results, checkpoints and
stream state go under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tavola", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the analyses expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Most bytes of stored table and of shuffled rows that one task takes.  Spark's own sizes
# let a task's share, and the memory that it sorts and groups in, grow with the tables.
SCAN_BYTES = 16 << 20
SHUFFLE_BYTES = 8 << 20
# A larger partition of a join, such as the rows of one busy guest, is split over several tasks.
SKEWED_BYTES = 2 * SHUFFLE_BYTES


def session_for_size(spark: SparkSession, stored_bytes: int) -> SparkSession:
    """A session of the same application, set like ``spark``, whose tasks stay small however much is stored.

    Shuffled rows are dealt out to more partitions the more bytes the tables
    have, and Spark joins small partitions only up to a fixed size.  Smaller
    sizes set in ``spark`` are kept, and ``spark`` itself is left as it is.
    """
    sized = spark.newSession()
    inherited = sized.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited.get(key) != value and sized.conf.isModifiable(key):
            sized.conf.set(key, value)
    for key, most in (("spark.sql.files.maxPartitionBytes", SCAN_BYTES),
                      ("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES),
                      ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", SKEWED_BYTES)):
        if _bytes_of(spark, sized.conf.get(key)) > most:
            sized.conf.set(key, str(most))
    # Rows are shuffled with less compression than they are stored with, hence the smaller share.
    # With a writer kept open per folder, Spark need not sort all rows by folder before it writes them.
    sized.conf.set("spark.sql.maxConcurrentOutputFileWriters", "1")
    partitions = max(int(sized.conf.get("spark.sql.shuffle.partitions")), 4 * stored_bytes // SHUFFLE_BYTES)
    sized.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    return sized


def _bytes_of(spark: SparkSession, size: str) -> int:
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def stored_size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder, in any storage that Spark can reach; 0 if there is none."""
    if not path_exists(spark, path):
        return 0
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Where that is unset, a session that
    runs on one machine gets a temporary folder of its own; on a cluster it is
    an error, because executors do not share local folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return _local_folder()


@functools.cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="tavola-")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/tavola-{purpose}-{uuid.uuid4().hex[:12]}"


def source_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under :func:`shared_dir` that belongs to one job over one source folder, the same in every run."""
    return f"{shared_dir(spark)}/tavola-{purpose}-{zlib.crc32(source.rstrip('/').encode()):08x}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, in any storage that Spark can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
