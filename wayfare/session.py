"""Session construction and the shared folders jobs write to.

Jobs never write to a machine-local temporary folder on a cluster: scratch
output goes under the folder the cluster names in ``spark.checkpoint.dir``.
Only when no such folder is configured (a laptop or a test) does the session
get a fresh private one.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit this workload on any cluster size: adaptive execution
# re-plans joins and coalesces the small shuffles of the trend aggregations,
# and a fixed time zone keeps date rendering independent of the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "wayfare",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with this package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a fresh
    private folder is created and registered as the checkpoint folder, which
    is only appropriate for single-machine runs and tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    root = tempfile.mkdtemp(prefix="wayfare-")
    if sc is not None:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"



def is_missing_path(error: Exception) -> bool:
    """True when a read failed because its path does not exist."""
    from pyspark.errors import AnalysisException

    if not isinstance(error, AnalysisException):
        return False
    condition = error.getCondition() if hasattr(error, "getCondition") else error.getErrorClass()
    return condition == "PATH_NOT_FOUND" or "does not exist" in str(error)
