"""Build a SparkSession tuned for these jobs. They also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.app.name": "codeledger",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Table writes rely on adaptive query execution to split large code lists and coalesce small ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small load writes many files, so avoid coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A staged release has about 60 partitions, too few to justify a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.config(map={**SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()
