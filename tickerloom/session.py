"""Default SparkSession for callers that do not supply one. Its settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams checkpoint DataFrames in every micro-batch; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same stages; these two settings let them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_MODE_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.defaultJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def get_spark_session(
    cores: int = 0, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the ``spark-submit`` session, or a local-mode session if ``cores`` is set."""
    builder = SparkSession.builder.appName("tickerloom").config(map=SETTINGS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(map=LOCAL_MODE_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
