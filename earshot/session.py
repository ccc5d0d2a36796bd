"""SparkSession setup and the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that affect results and output files. They are applied to every session passed to the library.
REQUIRED_SETTINGS = {
    # Spark's default INT96 timestamps carry no statistics, so time filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value of a duplicate JSON key instead of treating the object as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
SETTINGS = {
    **REQUIRED_SETTINGS,
    # AQE sizes shuffle partitions, picks broadcast joins from runtime statistics and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Ids and JSON compress so well that a few megabytes of file or shuffle data can keep several cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256kb",
    "spark.sql.files.openCostInBytes": "1mb",
    # Results never depend on the session time zone; it only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # A load generates more classes than the default cache of 100 holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    builder = SparkSession.builder.appName("earshot").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply :data:`REQUIRED_SETTINGS` to an existing session. Spark has no way to set them per call."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark
