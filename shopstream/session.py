"""Session settings and the shared scratch location for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions; all
# calendar arithmetic is in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "shopstream"
) -> SparkSession:
    """A local session for tests, benchmarks and trying the library on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the directory set on the SparkContext).
    Only a local-mode session without one gets a fresh temporary folder, set
    on the context so later calls agree; a cluster session must name a folder
    that every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstream-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder reachable by all executors"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/shopstream/{name}-{uuid.uuid4().hex[:12]}"
