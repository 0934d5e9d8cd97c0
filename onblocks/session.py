"""SparkSession configuration for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint on every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw lines compress about 10x in Parquet, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

# Streaming jobs accept arbitrarily late data, so state never expires and is kept on disk in RocksDB.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "onblocks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism are left to spark-submit."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    return apply_default_settings(spark, _SQL_SETTINGS)


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Apply default SQL settings without overriding those set at application startup."""
    startup_conf = spark.sparkContext.getConf()
    for name, value in defaults.items():
        if not startup_conf.contains(name):
            spark.conf.set(name, value)
    return spark
