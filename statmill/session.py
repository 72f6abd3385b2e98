"""SparkSession setup with tuned defaults. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches repeat their plans, so reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached batches to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

CLUSTER_DEFAULTS = {
    # The streams never drop late data, so their state keeps growing and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed here or to spark-submit override defaults."""
    builder = SparkSession.builder.appName("statmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()

    defaults = SQL_DEFAULTS | (
        _get_local_defaults(spark) if is_local(spark) else CLUSTER_DEFAULTS
    )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def with_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session with the same config plus ``settings``, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    inherited = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for name, value in (*inherited, *settings.items()):
        new_session.conf.set(name, value)
    return new_session


def _get_local_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Local files are cheap to open, so even small ones are worth splitting across cores.
        "spark.sql.files.openCostInBytes": "256k",
    }
