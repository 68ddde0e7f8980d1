"""Session settings and the shared working folder.

Jobs that write (snapshots, quarantines, stream checkpoints, dashboard extracts) put their
files under the folder the cluster names in ``spark.checkpoint.dir``. It must be shared by all
executors, so a job never picks a machine-local folder on a cluster: the only fallback is a
fresh temporary folder when the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that let Catalyst and adaptive execution do the physical planning: AQE re-plans
# joins from measured sizes (broadcasting only sides it has measured), splits skewed
# partitions, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (all distinct claim rows) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "surplus-analytics", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the session runs in
    local mode, a fresh temporary folder is created and registered as the checkpoint folder;
    on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="surplus-work-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A folder under the work root that no earlier run used."""
    return f"{work_root(spark)}/surplus/{kind}/{uuid.uuid4().hex}"
