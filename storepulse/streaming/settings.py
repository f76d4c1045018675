"""Spark session settings applied when streaming queries start."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from storepulse.session import is_local

NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# In a task's sort buffer or hash table, rows take about 40 times their compressed size on disk.
TASK_INPUT_BYTES = 8 * 2**20

# Keep state on disk rather than on the heap and checkpoint only the changelog. Disable row count tracking, which
# would cost a lookup for every write.
DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, Hadoop spawns several processes per checkpoint file and already keeps its own checksums.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_query_start_lock = Lock()


def get_task_sizing_settings(spark: SparkSession, log_bytes: int) -> dict[str, str]:
    """Return settings that scale task count rather than task size, with state sized for ``log_bytes`` of input."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_INPUT_BYTES)
    }
    default_partitions = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    required_partitions = -(-log_bytes // TASK_INPUT_BYTES)
    if required_partitions > int(
        spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) or default_partitions
    ):
        # Each partition's state store has its own off-heap write buffer.
        settings |= {
            SHUFFLE_PARTITIONS_KEY: str(required_partitions),
            "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
        }
    return settings


@contextmanager
def starting_queries(
    spark: SparkSession, required: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``required`` settings, plus defaults for any keys not set in the session.

    A query copies the session's settings at startup. Jobs start under a lock so that none picks up another's settings.
    """
    defaults = dict(DEFAULTS)
    if is_local(spark):
        defaults |= LOCAL_DEFAULTS | {
            SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)
        }
    with _query_start_lock:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*defaults, *required)
        }
        overrides = {
            key: value for key, value in defaults.items() if original_conf[key] is None
        } | dict(required)
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in overrides:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])
