"""Spark session settings that the jobs rely on."""

from pyspark.sql import SparkSession

# These defaults never override values set by the cluster or the caller.
TUNING_DEFAULTS = {
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The legacy INT96 encoding has no statistics, which prevents date filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Python UDFs need several times their Arrow batch size in memory, outside the Spark-managed heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state is retained for long or unbounded periods to handle late data, so keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "orderbarn", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Avoid recompilation: one micro-batch generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **settings,
        }
    )
    if master:
        builder = builder.master(master)
    return apply_tuning_defaults(builder.getOrCreate())


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply each setting in ``TUNING_DEFAULTS`` that is not already set on the session."""
    for name, value in TUNING_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Shops send them, and Spark would otherwise reject the body."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
