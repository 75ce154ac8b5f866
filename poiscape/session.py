"""SparkSession factory with configuration tuned for the poiscape jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    app_name: str = "poiscape",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. SQL settings passed here or to ``spark-submit`` override defaults.

    These settings do not affect results, so the jobs also work with any other session.
    """
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    # Cap file listing parallelism: by default, Spark runs one task per subdirectory, however small.
    listing_defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            4 * spark.sparkContext.defaultParallelism
        )
    }
    for name, value in {**_SQL_DEFAULTS, **listing_defaults}.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
