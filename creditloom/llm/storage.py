"""Checkpoints for steps whose shuffles are as large as the corpus."""

from pyspark.sql import DataFrame

from creditloom.sources.scratch import materialize

_STEP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and let Spark clean up its shuffle files.

    A job then needs disk space only for its largest step rather than for all steps combined. Skew
    join optimization is forced during the computation, even if it adds a shuffle.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STEP_CONFIG}
    try:
        for name, value in _STEP_CONFIG.items():
            conf.set(name, value)
        return materialize(df.select("*"))
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)
