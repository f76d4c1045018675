"""Batch and streaming readers for the store's logs, always with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, unix_millis
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from storepulse.sources import csv_lines
from storepulse.storage.paths import SharedPath

# By default a file stream skips files that were modified more than a week before the newest file.
READ_ALL_FILES_OPTIONS = {"maxFileAge": f"{2**62}ms"}


@dataclass(frozen=True)
class Source:
    """A log's location (file, directory or glob) and read options. Pass a plain path instead to use the defaults.

    ``format`` is ``parquet``, or ``text`` for raw server log lines.
    ``max_files_per_batch`` limits the micro-batch size when a stream has a backlog.
    """

    path: str
    format: str = "parquet"
    max_files_per_batch: int | None = None

    @classmethod
    def of(cls, source: "Source | str") -> "Source":
        return source if isinstance(source, cls) else cls(source)


@dataclass(frozen=True)
class Log:
    """A log type, defined by its name and schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return this log's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this log from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, source: Source | str) -> DataFrame:
        """Read the log as a batch DataFrame."""
        source = Source.of(source)
        return self._open(spark.read, source.format, source.path)

    def stream(self, spark: SparkSession, source: Source | str) -> DataFrame:
        """Read the log as a stream that picks up new files."""
        source = Source.of(source)
        reader = spark.readStream.options(**READ_ALL_FILES_OPTIONS)
        if source.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", source.max_files_per_batch)
        path = source.path
        if SharedPath(spark, path).is_file():
            # File streams accept only directories and globs, so use a glob that matches just this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return self._open(reader, source.format, path)

    def check_schema(self, spark: SparkSession, source: Source | str) -> None:
        """Raise ``ValueError`` if a column is missing or has the wrong type. Spark reads missing columns as null."""
        source = Source.of(source)
        if source.format == "text":
            return
        actual_types = dict(spark.read.format(source.format).load(source.path).dtypes)
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
            for field in StructType.fromDDL(self.schema)
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise ValueError(
                f"{source.path} is no {self.name} log: {'; '.join(mismatches)}"
            )

    def _open(
        self, reader: DataFrameReader | DataStreamReader, file_format: str, path: str
    ) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        if file_format != "text":
            return (
                reader.format(file_format)
                .schema(self.schema)
                .load(path)
                .select(columns)
            )
        # Text files have no line IDs. The feed is the parent directory name; arrival time is the modification time.
        lines_df = reader.text(path).select(
            lit(None).cast("bigint").alias("line_id"),
            regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1).alias("feed"),
            col("value").alias("line"),
            unix_millis("_metadata.file_modification_time").alias("arrival_ms"),
        )
        if self.name in csv_lines.LAYOUTS:
            return csv_lines.parse_strictly(lines_df, self.name).select(columns)
        if "line" not in columns:
            raise ValueError(f"{self.name} has no text form")
        return lines_df.select(columns)


USER_BEHAVIOR = Log(
    "user_behavior",
    "user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint, arrival_ms bigint",
)
ACCESS_LOG = Log("access_log", "line_id bigint, line string, arrival_ms bigint")
APP_EVENTS = Log(
    "app_events",
    "user_id string, behavior string, channel string, epoch_ms bigint, arrival_ms bigint",
)
AD_CLICKS = Log(
    "ad_clicks",
    "user_id bigint, ad_id bigint, province string, city string, epoch_s bigint, arrival_ms bigint",
)
LOGINS = Log(
    "logins",
    "user_id bigint, ip string, event_type string, epoch_s bigint, arrival_ms bigint",
)
ORDER_EVENTS = Log(
    "order_events",
    "order_id bigint, event_type string, tx_id string, epoch_s bigint, arrival_ms bigint",
)
RECEIPTS = Log(
    "receipts", "tx_id string, pay_channel string, epoch_s bigint, arrival_ms bigint"
)
CSV_LINES = Log(
    "csv_lines", "line_id bigint, feed string, line string, arrival_ms bigint"
)
CLICK_LABELS = Log("click_labels", "user_id bigint, is_fraud boolean")
LOGIN_LABELS = Log(
    "login_labels",
    "user_id bigint, ip string, event_type string, epoch_s bigint, is_takeover boolean",
)
