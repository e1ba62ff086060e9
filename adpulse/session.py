"""Session helpers: building a session and locating shared working folders.

Jobs that persist intermediate tables (reports, snapshots, upsert targets,
stream checkpoints) write below the shared folder named by
``spark.checkpoint.dir``. On a cluster that folder must be a shared file
system or object store; the helpers never fall back to a machine-local
folder there. Only a ``local[...]`` session without the setting gets a fresh
temporary folder, which is what tests use.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "adpulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC, AQE)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a temporary one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_generated(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="adpulse-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def _looks_generated(path: str) -> bool:
    # SparkContext appends a random UUID folder to the configured checkpoint dir.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def new_run_dir(spark: SparkSession, job: str, run_ts: _dt.datetime | None = None) -> str:
    """A fresh, never reused folder for one run of ``job`` below the shared folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    stamp = (run_ts or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%dT%H%M%S")
    return f"{base}/adpulse/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for state that later runs of ``job`` must find again."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/adpulse/{job}"


def source_dir(spark: SparkSession, job: str, source: str) -> str:
    """The stable folder of ``job`` for one ``source`` folder of input tables."""
    return f"{job_dir(spark, job)}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
