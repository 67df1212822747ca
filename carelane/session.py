"""Session settings and the shared work folder.

Jobs that persist something (history versions, stream checkpoints, run logs,
quarantined messages) write below one work root.  On a cluster that root is
the shared folder named by ``spark.checkpoint.dir``; it is read from the
session.  Only a local-mode session without that setting gets a fresh
private folder, so tests and single-machine runs work unconfigured.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings a job session should carry; applied by ``build_session``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster (about 1,000 executors over tens of terabytes).  Shuffles start
# wide and adaptive execution coalesces them to about 256 MB per task; scans split at 256 MB;
# joins whose smaller side measures under 64 MB at run time are broadcast, others sort-merge,
# and skewed join partitions are split.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.memory.fraction": "0.7",
}


def build_session(master: str | None = None, app_name: str = "carelane", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The folder below which jobs keep durable state: the setting ``spark.checkpoint.dir`` itself.

    Spark checkpoints into a new random subfolder of it in every session, so state must not be kept
    there.  When the setting is missing and the session runs in local mode, a new private folder is
    made.  On a cluster the setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running carelane jobs")
        folder = _PRIVATE_FOLDERS.setdefault(sc.applicationId, "") or tempfile.mkdtemp(prefix="carelane-")
        _PRIVATE_FOLDERS[sc.applicationId] = folder
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


_PRIVATE_FOLDERS: dict[str, str] = {}


def state_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A per-job folder below the work root, keyed by the job's inputs.

    The key is a short digest of ``keys`` (usually the input paths), so a job
    run over other inputs never shares checkpoints or outputs with this one.
    """
    digest = hashlib.sha1("\x00".join(keys).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/carelane/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, checked through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))
