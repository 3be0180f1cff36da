"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "granary", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    On a cluster leave ``master`` unset and pass ``spark.checkpoint.dir`` (a
    shared folder) in ``conf``; jobs that cut lineage or land outputs use it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or a directory set with
    ``setCheckpointDir``).  When neither is set and the session runs in local
    mode, a fresh local folder is created and registered; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="granary-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/work/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def cut_lineage(df):
    """``df.checkpoint()`` into the session's checkpoint folder (set up by
    ``checkpoint_root`` when missing in local mode).  The written copy survives
    executor loss and ends the lineage, unlike a local checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks: dict[str, Callable[[], object]], max_workers: int = 4) -> dict[str, object]:
    """Run independent Spark actions (for example two model fits) from
    separate threads so their jobs share the cluster instead of queueing;
    returns each task's result by name and re-raises the first failure."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
