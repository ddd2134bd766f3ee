"""Recommended Spark settings that the jobs are tuned for. They do not affect results."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet keeps no statistics for the default INT96 timestamps, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "rosterflow") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller sets master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
