"""Working storage that outlives executors, in the folder named by ``spark.checkpoint.dir``."""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

LOCAL_FOLDER_VARIABLE = "STAYLINE_LOCAL_SCRATCH"
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    In local mode, fall back to ``STAYLINE_LOCAL_SCRATCH`` if none is configured.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    )
    if not checkpoint_dir and re.fullmatch(r"local(\[.*\])?", sc.master):
        checkpoint_dir = os.environ.get(LOCAL_FOLDER_VARIABLE)
    if not checkpoint_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not current_checkpoint_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that downstream steps can reuse it without recomputation.

    Checkpointing truncates the lineage, so upstream shuffle files are cleaned up immediately.
    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    # The setting is captured when a plan is created, so enable it only while creating this plan.
    with _settings_lock:
        previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
        spark.conf.set(_DROP_SHUFFLE_FILES, "true")
        try:
            rows_with_cleanup = rows.select("*")
        finally:
            spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
    return rows_with_cleanup.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
