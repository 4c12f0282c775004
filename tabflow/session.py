"""SparkSession builder with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One release can skew a join; split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Input files are small: a few megabytes per million fact rows, a few kilobytes per workbook.
    "spark.sql.files.openCostInBytes": "128k",
    # Jobs repeat the same stages for every dataset, batch and pass, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Without per-session class loaders, generated code is shared with streams and loads faster.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after each stage, by default with every expression.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression makes large plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tabflow",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``options`` and spark-submit settings override :data:`DEFAULTS`."""
    overrides = {**(options or {}), **({"spark.master": master} if master else {})}
    # Settings passed to spark-submit can only be read once the JVM is running.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    submit_conf = SparkConf()
    defaults = {
        key: value for key, value in DEFAULTS.items() if not submit_conf.contains(key)
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **overrides})
        .getOrCreate()
    )
