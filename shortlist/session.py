"""SparkSession setup for the CLI, and the configuration that jobs require in any session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Keep the last value for duplicate keys in request JSON. By default, such JSON fails to parse.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression takes longer than a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each batch generates a few hundred classes; caching them all avoids recompilation in the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark renders the plan for its listeners after every AQE step. Simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # A lookup may read thousands of small folders. Cap parallelism to avoid one listing task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
}


def build_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``overrides`` take precedence over ``DEFAULT_SETTINGS``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SETTINGS, **(overrides or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to a session. Jobs call this during setup; operators never change settings."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark
