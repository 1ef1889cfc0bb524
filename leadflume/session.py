"""Spark session configuration tuned for these jobs. Any other session gives the same results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, which can only be set at session startup.
STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression makes wide plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# Applied only when not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Splitting a skewed join key is worth an extra shuffle when it can account for a third of a table.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of the smaller side is under this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reports share most of their plans, so omitting stage IDs from class names lets them reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # The plan description is regenerated after every stage, and the fact table has about twenty stages.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to spark-submit's value; `settings` override the defaults."""
    builder = SparkSession.builder.appName("leadflume").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
