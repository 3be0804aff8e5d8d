"""Session-level helpers: shared folders for checkpoints and job output.

Jobs cut long lineages with reliable ``checkpoint()`` and write their
tables into a shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir``; a machine-local temporary folder is only used
when Spark runs in local mode and no folder is configured (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.shelfcast.outputDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode
    session with nothing configured gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured
    if current is not None:
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="shelfcast-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs without an explicit destination write tables."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    return _join(checkpoint_root(spark), "shelfcast-output")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, empty folder for one run of a job (never reused)."""
    return _join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _join(base: str, leaf: str) -> str:
    return base.rstrip("/") + "/" + leaf
