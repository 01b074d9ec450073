"""Build the SparkSession for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A reading compresses to about one byte, so default partition sizes make tasks run too long.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen can emit for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session tuned for these jobs, with `conf_overrides` applied over the defaults."""
    builder = SparkSession.builder.appName("dockcast")
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    ).getOrCreate()
