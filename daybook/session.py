"""Spark session setup and tuning for these jobs. None of the settings affect results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Defaults for the library's own writes, applied unless the session already sets them.
WRITE_SETTINGS = {
    # Raw text is expensive to parse for its size, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Spark's default, INT96, is deprecated, slow, and does not support data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task that expands accounts into daily rows would otherwise write them all to one file.
    "spark.sql.files.maxRecordsPerFile": "20000000",
}

SESSION_SETTINGS = WRITE_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    # Jobs share most of their generated code, so caching it avoids recompilation in the JVM.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    app_name: str = "daybook", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster size are left to `spark-submit`."""
    conf = SparkConf(loadDefaults=False).setAll(
        list((SESSION_SETTINGS | (overrides or {})).items())
    )
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with forced_settings(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    ):
        yield


@contextmanager
def forced_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
