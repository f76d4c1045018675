"""SparkSession configuration and helpers."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Optional settings for usability and performance. The library works in any session.
SETTINGS = {
    # Display timestamps in UTC to match the reports, which always use UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming jobs rebuild their query plans for every micro-batch, so keep planning and codegen overhead low.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master, memory and partition counts."""
    return SparkSession.builder.appName("storepulse").config(map=SETTINGS)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus SQL ``overrides``, without affecting other sessions."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_fanout_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use before a fan-out step.

    Without an explicit count, adaptive query execution would coalesce partitions based on their pre-fan-out size.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )
