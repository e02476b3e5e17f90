"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that persist state (models, run records, quarantine tables, streaming
checkpoints) write below ``spark.checkpoint.dir``, the shared folder the
cluster names.  The setting is read from the session; only when it is unset
(a bare local session, as in tests) does ``work_dir`` pick a folder itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "revlens") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the session's checkpoint directory for persisted job state."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and not spark.sparkContext.master.startswith(("local[", "local ")) and spark.sparkContext.master != "local":
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_WORK:
            _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="revlens-")
            spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_WORK[key], "rdd"))
        base = _LOCAL_WORK[key]
    return os.path.join(base, "revlens", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below ``work_dir`` (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])
