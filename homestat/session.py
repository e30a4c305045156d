"""Session settings the jobs rely on, and the shared folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Outside local mode the setting must be present, because job outputs and
    stream progress must survive the loss of any one machine. A local
    session without it gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; jobs need a shared folder for their outputs")
    root = tempfile.mkdtemp(prefix="homestat-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared checkpoint folder, marked as the library's."""
    return claim_folder(spark, f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")


# A folder this library created holds this marker file; readers skip names starting with '_'.
OWNER_MARKER = "_homestat_owned"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def claim_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` if needed and mark it as made by this library."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, OWNER_MARKER)
    if not fs.exists(marker):
        fs.create(marker, True).close()
    return path


def owns(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies inside a folder this library made (the folder itself included)."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    while p is not None:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(p, OWNER_MARKER)):
            return True
        p = p.getParent()
    return False


def prepare_output(spark: SparkSession, path: str, replace: bool = False) -> None:
    """Make sure writing to ``path`` removes nothing the library did not make.

    An existing folder outside the library's own folders is only replaced
    when the caller asks for it with ``replace``.
    """
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and not replace and not owns(spark, path):
        raise FileExistsError(f"{path} exists and was not made by this library; pass replace=True to replace it")


def finish_output(spark: SparkSession, path: str) -> None:
    """Mark a folder just written as the library's own."""
    claim_folder(spark, path)


def recommended_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Session settings sized for reading ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions start at about one per 256 MB of input (at least two
    per core) and adaptive execution coalesces the small ones and splits
    skewed ones at run time; scans read 256 MB splits. The library never
    changes session settings itself; apply these when building the session.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
    }
