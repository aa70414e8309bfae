"""The Spark settings that the operators rely on, and a session builder that applies them."""

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Timestamps are parsed, formatted and truncated to dates in UTC, and stored with microsecond precision.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value for duplicate JSON keys or field names.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Split skewed join partitions across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults for sessions that this package builds. They do not affect query results.
PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, so reuse generated code and reduce the overhead of building and logging plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Decoding is expensive per shuffled byte, so preserve more parallelism for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, then fill in unset options with defaults based on cluster size."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in _get_cluster_defaults(spark).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def _get_cluster_defaults(spark: SparkSession) -> dict[str, int | str]:
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        # By default, Spark would launch one task per file when listing many small files.
        return {
            "spark.sql.shuffle.partitions": cores,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        }
    return {
        "spark.sql.shuffle.partitions": max(200, 8 * cores),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("sluiceway").config(
        map={**PREFERRED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
