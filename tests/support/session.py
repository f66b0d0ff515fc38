"""Local SparkSession shared by the tests."""

import tempfile
from functools import cache

from pyspark.sql import SparkSession


@cache
def local_session() -> SparkSession:
    """Return a session with a half-hour UTC offset and DST to expose time zone dependencies."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run many small plans once each, so using only the C1 JIT compiler is faster.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="sluiceway-tests-"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
