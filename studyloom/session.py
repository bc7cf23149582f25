"""SparkSession factory with defaults tuned for these jobs. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Line tables compress well and cost far more to parse than to read, so prefer small splits.
    "spark.sql.files.openCostInBytes": "512k",
    # Studies consist of many small files, and by default Spark launches a listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "20000",
    # A single merge generates several hundred classes, most of which are reused across jobs.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The jobs ship no JVM code, and without per-session class loaders each class compiles once.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("studyloom").config(
        map={**DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
