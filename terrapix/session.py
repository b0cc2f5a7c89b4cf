"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


PATCH_ROWS_PER_BATCH = 256
"""Rows per Arrow batch and per Parquet read batch.

A full 256 x 256 patch row is about 1.5 MB, so Spark's defaults (10,000 and
4,096 rows) would build multi-gigabyte batches; 256 rows keep them near
400 MB.  Set the same two settings on cluster sessions that handle patches.
"""


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "terrapix") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(PATCH_ROWS_PER_BATCH))
        .config("spark.sql.parquet.columnarReaderBatchSize", str(PATCH_ROWS_PER_BATCH))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage files write below this folder, never
    to a machine-local temporary folder.  Only a local-mode session without
    the setting (one machine, so any folder is shared) gets a fresh folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            import tempfile

            sc.setCheckpointDir(tempfile.mkdtemp(prefix="terrapix-checkpoints-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one job's staged output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, *actions: Callable) -> list:
    """Run Spark actions that do not need each other at the same time; returns their results.

    All of them have ended when the call returns or raises the error of the first that failed.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        return [r.result() for r in [pool.submit(inheritable_thread_target(spark)(a)) for a in actions]]
