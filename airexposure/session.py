"""Session settings and the shared storage location of stored tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are designed for.  They can be applied to a
# session that someone else created, because none of them is static.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "airexposure",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)


def storage_root(spark: SparkSession, *parts: str) -> str:
    """A folder for stored tables and stream progress.

    It lies under the shared folder the cluster names in
    ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh temporary folder; on a cluster the setting is
    required, since a machine-local folder would not be seen by executors.
    """
    sc = spark.sparkContext
    # The configured folder, not the per-application subfolder Spark makes in
    # it, so stored tables and stream progress survive a restarted session.
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for stored tables")
        root = tempfile.mkdtemp(prefix="airexposure-")
        sc.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), "airexposure", *parts])


def default_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stored table's folder for one input folder, under the shared storage root."""
    tag = hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]
    return storage_root(spark, tag, name)


def fresh_storage(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`storage_root` for one job run."""
    return storage_root(spark, name, f"run-{os.getpid()}-{os.urandom(6).hex()}")
