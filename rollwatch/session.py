"""SparkSession builders with the recommended configuration for rollwatch jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints of staged results once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single refresh generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``. ``conf`` overrides the defaults."""
    settings = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName("rollwatch").config(map=settings).getOrCreate()


def local_session(cores: int, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Task and file overhead is low in local mode, so even a few megabytes benefit from using all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.files.openCostInBytes": "512k",
        # Unlike an object store, a local disk lists years of daily partitions faster than a listing job can start.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
        # A single class loader lets planning and tasks share generated code instead of compiling it twice.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return build_session({**local_conf, **(conf or {})})
