"""Spark session factory and the default configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Event times are timezone-naive. Pin UTC so timezone-aware logs do not vary by host.
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # With the default of 100, generated code is evicted and must be recompiled for repeated steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state has one row per account and never expires, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Master, memory and ``spark.checkpoint.dir`` come from spark-submit or from ``settings``."""
    builder = SparkSession.builder.appName("stayline")
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()
