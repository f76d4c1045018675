"""Message topics backed by Kafka or a Parquet directory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from storepulse.sources.logs import READ_ALL_FILES_OPTIONS
from storepulse.storage.paths import SharedPath

KAFKA_SCHEME = "kafka://"
MESSAGE_SCHEMA = "topic string, key string, value string"


@dataclass(frozen=True)
class Topic:
    """A topic whose ``destination`` is ``kafka://host:port`` (requires Spark's Kafka connector) or a directory.

    Directory writes are exactly-once. Kafka writes are at-least-once: a micro-batch may be resent after a failure.
    """

    destination: str
    name: str

    def _connector(self) -> tuple[str, dict[str, str]]:
        if self.destination.startswith(KAFKA_SCHEME):
            return "kafka", {
                "kafka.bootstrap.servers": self.destination.removeprefix(KAFKA_SCHEME)
            }
        return "parquet", {"path": f"{self.destination}/{self.name}"}

    def writer(self, df: DataFrame, value: Column) -> DataStreamWriter:
        """Return a stream writer that publishes one message per row, with a null key."""
        connector, options = self._connector()
        null_key = lit(None).cast("string")
        messages_df = df.select(
            lit(self.name).alias("topic"), null_key.alias("key"), value.alias("value")
        )
        return messages_df.writeStream.format(connector).options(**options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the ``topic``, ``key`` and ``value`` of all available messages."""
        return self._open(spark, spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message."""
        return self._open(spark, spark.readStream)

    def _open(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        connector, options = self._connector()
        if connector == "kafka":
            reader = reader.options(subscribe=self.name, startingOffsets="earliest")
        else:
            SharedPath(spark, options["path"]).make_folder()
            reader = reader.schema(MESSAGE_SCHEMA).options(**READ_ALL_FILES_OPTIONS)
        messages_df = reader.format(connector).options(**options).load()
        return messages_df.select(
            "topic", col("key").cast("string"), col("value").cast("string")
        )
