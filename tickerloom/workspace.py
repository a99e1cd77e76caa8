"""Checkpointing, scratch storage and concurrency helpers.

Scratch data is written to the cluster's shared folder so that it survives executor loss.
"""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()
# Marker attribute on DataFrames. A module-level list would be pickled with code sent to workers.
_CHECKPOINT_MARK = "_tickerloom_checkpoint"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one machine and one JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only local mode can do without the setting.

    It then gets a temporary folder, which lasts as long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tickerloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tickerloom/{prefix}-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so it can be reused without recomputation.

    DataFrames already checkpointed by this function are returned unchanged.
    """
    if _CHECKPOINT_MARK not in vars(rows):
        get_shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        setattr(rows, _CHECKPOINT_MARK, True)
    return rows


def project_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, preserving any checkpoint marker to avoid a redundant checkpoint."""
    selected_df = rows.select(*columns)
    if _CHECKPOINT_MARK in vars(rows):
        setattr(selected_df, _CHECKPOINT_MARK, True)
    return selected_df


def settled(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and let Spark delete its upstream shuffle files immediately.

    Spark otherwise keeps them until the next garbage collection, so a job with several large steps
    would need enough disk for all of their shuffle files at once.
    """
    conf = rows.sparkSession.conf
    with _SETTING_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            # A DataFrame captures the setting at creation, so derive a new one with a no-op filter.
            rows = rows.filter("true")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return checkpointed(rows)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Return the results in argument order. All actions finish before the first error, if any, is
    raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
