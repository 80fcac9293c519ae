"""Build a Spark session tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes shuffle partitions and splits skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams would otherwise accumulate intermediate results in the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The Spark UI is disabled, so skip generating a detailed plan description for every action.
    "spark.sql.ui.explainMode": "simple",
    # No job adds its own classes, and a per-session class loader slows down compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single run compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tillcast", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or start a session. The master, resources and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | dict(conf_overrides or {}))
        .getOrCreate()
    )
