"""Spark session defaults and the checkpoint folder used to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the library defaults.

    On a cluster pass ``master=None`` and let spark-submit decide; the shuffle
    partition count and the checkpoint folder come from the cluster settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_checkpoint_dir(spark)
    return spark


def apply_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point the SparkContext at the shared ``spark.checkpoint.dir`` folder.

    The folder is read from the session; nothing is invented here, so on a
    cluster the checkpoint files land in the shared location the cluster names.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh path for a job's own tables inside the shared checkpoint folder; nothing exists there yet."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, failing clearly when none is configured.

    Only a single-machine session (``local`` master) without a configured
    folder gets a fresh private folder of its own; a cluster session must
    name a shared folder in ``spark.checkpoint.dir``.
    """
    folder = apply_checkpoint_dir(spark)
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-checkpoints-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "iterative jobs cut lineage with DataFrame.checkpoint(); set "
            "spark.checkpoint.dir to a shared folder before running them")
    return folder
