"""Build a Spark session with the recommended settings for the library's jobs."""

from pyspark.sql import SparkSession

# Exclusion regexes with a repeated group use a few hundred bytes of stack per matched character.
THREAD_STACK = "-Xss64m"

RECOMMENDED_SETTINGS = {
    "spark.driver.defaultJavaOptions": THREAD_STACK,
    "spark.executor.defaultJavaOptions": THREAD_STACK,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on these settings, so any other session also works."""
    builder = SparkSession.builder.appName("turnout").config(
        map=RECOMMENDED_SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
