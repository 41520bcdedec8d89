"""Session helpers: a sensible session for local runs and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "supportlens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Adaptive execution re-plans joins at run time (broadcast when a side is
    measured small, skew splitting otherwise); the session zone is UTC so that
    zone-less timestamps never shift.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting); jobs that cut lineage or keep stream
    state write below it. On a cluster it is an error to run those jobs without
    one. A session with a ``local`` master, where every task runs on this
    machine, gets a new folder under the machine's temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="supportlens-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder shared by the cluster")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/supportlens-{purpose}-{uuid.uuid4().hex}"
