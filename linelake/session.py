"""SparkSession builders tuned for these jobs. Job results do not depend on these settings."""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These cannot be changed after the session starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compile generated code once and cache it for later runs and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this type has statistics, which let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_VFORK_JVM_OPTION = " -Djdk.lang.Process.launchMechanism=VFORK"


def build_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Build a session. `settings` override the spark-submit config, which overrides `_DEFAULT_CONFIG`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    set_defaults(spark, _DEFAULT_CONFIG)
    return spark


def local_session(
    cores: int | str = "*", settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Build a local-mode session for development and tests."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # By default, listing more than 32 paths starts a job with a task per path, which gains nothing locally.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
        # Over loopback TCP, a large Arrow batch from a Python worker can stall on a dropped packet.
        "spark.python.unix.domain.socket.enabled": sys.platform == "linux",
        # Without its native library, Hadoop spawns a chmod process per file. VFORK is the fastest launch mechanism.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC"
        + _VFORK_JVM_OPTION * (sys.platform == "linux"),
    }
    return build_session("linelake", {**local_config, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in a single JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not set in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
