"""Spark session configuration for the CLI and streaming jobs. No setting affects results."""

from contextlib import suppress

from pyspark.errors import AnalysisException, PySparkRuntimeError
from pyspark.sql import SparkSession

# Late tickets are never dropped, so streaming state is unbounded and must be stored off-heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so month filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few years of monthly partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def get_session(app_name: str = "revload") -> SparkSession:
    """Return the active session, or create one with the CLI defaults."""
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        spark = SparkSession.builder.appName(app_name).getOrCreate()
    _apply_config_defaults(spark, SQL_DEFAULTS)
    return spark


def streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's configuration, defaulting to the RocksDB state store."""
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited.get(key) != value:
            # Configs that cannot be set at runtime have no effect on the caller's session either.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    _apply_config_defaults(session, ROCKSDB_STATE_CONFIG)
    return session


def _apply_config_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    for key in defaults.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, defaults[key])
