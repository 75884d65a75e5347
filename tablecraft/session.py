"""Session settings and the shared folders a job writes to.

Jobs never pick a machine-local folder. Checkpoints go to the folder the cluster names in
``spark.checkpoint.dir``; results go under ``spark.tablecraft.output.dir`` when set, else
under the session's warehouse folder. Both are shared storage on a real cluster, be it an
object store or a folder mounted on every machine.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tablecraft.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings a job relies on: zone-free UTC dates, ANSI casts (bad count text fails the
# job), adaptive execution for runtime re-planning (partition coalescing, skew-join
# splitting, broadcast only after measuring a side's size), RocksDB for stream state,
# which keeps large state off the JVM heap, and removal of checkpoint files Spark wrote
# once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle sizing for a cluster.

    Start with about one shuffle partition per ``partition_bytes`` of input, at least three
    and at most ten per core (more would multiply shuffle blocks, which grow with mappers
    times reducers), and let adaptive execution coalesce small partitions at runtime.
    """
    partitions = min(10 * cores, max(3 * cores, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 512 << 20)),
    }


def build_session(app: str = "tablecraft", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write result tables.

    That is the one set for results, else the warehouse, a mounted folder included. Spark's
    default warehouse lies in a working directory that the executors of a cluster don't share;
    results then go to the checkpoint folder, and without one this raises ValueError.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    for folder in (_warehouse(spark), spark.conf.get(CHECKPOINT_DIR_CONF, None)):
        if folder and not _is_unshared(spark.sparkContext.master, folder):
            return f"{folder.rstrip('/')}/tablecraft"
    raise ValueError(f"set {OUTPUT_DIR_CONF} to a folder that all executors share")


def _is_unshared(master: str, folder: str) -> bool:
    """Whether ``folder`` is Spark's default warehouse on one machine's disk while executors run on others."""
    on_disk = folder.startswith(("file:", "/"))
    return not master.startswith("local") and on_disk and folder.rstrip("/").endswith("/spark-warehouse")


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; never reused, so nothing is overwritten."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    Only when the session names none (a local session, as in tests) is one chosen under
    the output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
