"""Spark session setup and library configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

BLOCK_ROWS_CONF = "spark.topictables.blockRows"
BROADCAST_BYTES_CONF = "spark.topictables.broadcastBytes"
PARTITION_BYTES_CONF = "spark.topictables.partitionBytes"

# These settings do not affect results; they only reduce the cost of long-running jobs.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A batch compiles more classes than the default codegen cache holds, and isolated streams cannot share them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Dictionary encoding saves no space on these high-cardinality columns and slows every write.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in (
        "kafka_offset",
        "source_offset",
        "record_ts",
        "record_value",
        "order_id",
        "event_time",
    )
}


@dataclass(frozen=True)
class FlushPolicy:
    """Flush a batch once it holds `rows` records or has been open for `seconds`."""

    rows: int = 100
    seconds: float = 5.0

    def __post_init__(self) -> None:
        if self.rows < 1 or self.millis < 1:
            raise ValueError("a flush needs at least one row and one millisecond")

    @property
    def millis(self) -> int:
        return round(self.seconds * 1000)

    @property
    def poll_millis(self) -> int:
        """The interval, in milliseconds, at which a stream polls for new rows."""
        return min(300, self.millis)


DEFAULT_FLUSH_POLICY = FlushPolicy()


def build_session(
    name: str = "topictables", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `config`."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS | (config or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_block_rows(spark: SparkSession) -> int:
    """Return the number of rows per key processed together before the key is split into blocks."""
    return int(spark.conf.get(BLOCK_ROWS_CONF, "16384"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 2**20)))


def get_partition_bytes(spark: SparkSession) -> int:
    """Return the size, in bytes, above which a state table's key range is split on write."""
    return int(spark.conf.get(PARTITION_BYTES_CONF, str(4 * 2**20)))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(key, None)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
