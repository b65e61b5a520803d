"""Spark session setup for command-line jobs."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by state or category; a few hundred keys need no sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep one state row per client, which outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session or create one. Cluster settings override `DEFAULT_SPARK_CONF`."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    sc = SparkContext.getOrCreate(SparkConf().setAppName(app_name))
    defaults = dict(DEFAULT_SPARK_CONF)
    if is_local(sc.master):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    missing_conf = {
        key: value for key, value in defaults.items() if not sc.getConf().contains(key)
    }
    return SparkSession.builder.config(map=missing_conf).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the `master` URL selects single-process local mode."""
    return master.partition("[")[0] == "local"
