"""Spark session creation and configuration for the warehouse."""

import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

# Settings that the jobs depend on. All can be set at runtime.
JOB_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Events expand more than 10x when read. At this partition size, a task can sort its input without spilling.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Rows are several times larger in memory than in Parquet. Without this, Spark would broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "4",
    # A duplicate key in a nested object must not cause the whole payload to fail parsing.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for sessions that the library starts itself.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A run over all tables generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With a class loader per session, every streaming query would recompile the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("cdcmart").config(
        map=JOB_SETTINGS | SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Apply `JOB_SETTINGS` to a session without overriding explicitly configured values."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@lru_cache(maxsize=1)
def ship_package(context: SparkContext) -> None:
    """Zip this package and distribute it with `addPyFile` so Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    archive_path = Path(SparkFiles.getRootDirectory(), "to-ship", "cdcmart-sources.zip")
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    context.addPyFile(str(archive_path))
