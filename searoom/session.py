"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from pyspark.sql import SparkSession

_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single search generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Return the session configured by spark-submit, or a local one if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("searoom").config(map=_CONFIG)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.driver.memory", local_memory)
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.sql.files.openCostInBytes", "1m")
        )
    return builder.getOrCreate()
