"""Spark session defaults and the settings that the library reads from a session."""

from dataclasses import dataclass

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark configuration entry with a default value."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum average number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS = IntSetting("spark.clickhub.minSliceRows", 25_000)
# Target number of rows per task after a fan-out step.
TASK_ROWS = IntSetting("spark.clickhub.taskRows", 500_000)


def build_session(
    app_name: str = "clickhub", conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resources are left to ``spark-submit``."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(conf_overrides or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
