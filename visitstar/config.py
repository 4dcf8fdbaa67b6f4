"""Session settings and the shared work folder.

Jobs that write tables (rebuilds, stream sinks, checkpoints, staged
intermediates) put them under the cluster's shared checkpoint folder, named
by ``spark.checkpoint.dir``.  Every run takes a new sub-folder, so no run
ever needs to delete another's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from visitstar.sinks.tables import run_stamp

_LOCAL_FALLBACK: dict[str, str] = {}

# Settings the jobs are tuned for; apply them when building a session.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "visitstar", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (the web UI stays off)."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``.

    When it is unset on a local session, a private temporary folder is used
    for the life of the process.  On a cluster an unset value is an error,
    since a machine-local folder is not visible to other executors.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if master.startswith("local"):
        if "root" not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK["root"] = tempfile.mkdtemp(prefix="visitstar-")
        return _LOCAL_FALLBACK["root"]
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<root>/<name>/<stamp>-<id>``."""
    return f"{work_root(spark)}/{name}/{run_stamp()}-{uuid.uuid4().hex[:8]}"
