"""Spark session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job is written for: UTC wall-clock times, adaptive execution
# (it coalesces small shuffles, splits skewed join partitions and switches to a
# broadcast join when a side turns out small at run time), Arrow for the few
# pandas steps. Results do not depend on the session time zone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Of a JSON field name repeated within one message, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Remove reliable checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Starting points for a large cluster (hundreds of executors, tens of TB per
# job): many shuffle partitions that adaptive execution coalesces down to about
# 128 MB each, 256 MB scan splits, skewed partitions split above 256 MB, and a
# broadcast threshold the planner checks against run-time sizes.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cartwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut a long lineage or keep files between steps write there;
    on a cluster it has to be storage every executor reaches, so it is never
    invented. Only a local-mode session without the setting gets a fresh
    temporary folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = current.get() if current.isDefined() else None
    if not path and spark.sparkContext.master.startswith("local"):
        import tempfile
        path = tempfile.mkdtemp(prefix="cartwise-checkpoint-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint folder."""
    import uuid
    return f"{checkpoint_dir(spark).rstrip('/')}/cartwise/{job}-{uuid.uuid4().hex}"
