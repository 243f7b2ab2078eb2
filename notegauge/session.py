"""Build a Spark session with defaults tuned for these jobs.

The library works with any session and preserves the configuration of a caller-provided one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Notes are tiny files and the history compresses 30x, so the default open cost of 4 MB per
    # file creates far too many tasks for notes and too few for the history.
    "spark.sql.files.openCostInBytes": "256k",
    # Streaming jobs must never evict a key, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Deployment settings take precedence over the defaults here."""
    builder = SparkSession.builder.appName("notegauge")
    spark = builder.config(map={**_STARTUP_CONFIG, **(overrides or {})}).getOrCreate()
    current_config = spark.conf.getAll
    for key in _DEFAULT_CONFIG.keys() - current_config.keys():
        spark.conf.set(key, _DEFAULT_CONFIG[key])
    return spark
