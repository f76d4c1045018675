"""Journal of a streaming job's recent rows, used as lookback state by later micro-batches.

Each batch appends only its own rows, so its write cost is independent of the state size. It also writes metadata with
the job's progress and the earlier batches that still hold unexpired rows. Rows and metadata are committed atomically
and are immutable, so a retried batch reads the same state as its first attempt.
"""

import json
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from storepulse.storage.paths import FolderTracker, SharedPath
from storepulse.storage.tables import create_empty_df, publishing

METADATA_FILE = "_note.json"
# Within a run, a batch below this size is compacted into the next, so low-volume logs produce few small files.
SMALL_BYTES = 2**20


class Journal:
    """Stores rows with an ``epoch_s`` column in one ``batch=<id>`` directory per appended batch."""

    def __init__(self, folder: SharedPath):
        self._folder = folder
        self._written = FolderTracker()
        self._note = cache(self._read_note)

    def _part(self, batch: int | str) -> SharedPath:
        return self._folder / f"batch={batch}"

    def _batches_before(self, batch_id: int) -> list[int]:
        return sorted(
            batch
            for batch in map(int, self._folder.partition_values("batch"))
            if batch < batch_id
        )

    def _read_note(self, batch_id: int) -> dict:
        prior_ids = self._batches_before(batch_id)
        return (
            json.loads((self._part(prior_ids[-1]) / METADATA_FILE).read_text())
            if prior_ids
            else {"parts": {}, "progress": {}}
        )

    def progress(self, batch_id: int) -> dict:
        """Return the progress recorded by the last batch before ``batch_id``, or an empty dict."""
        return self._note(batch_id)["progress"]

    def read(self, batch_id: int, schema: StructType | str, since_s: int) -> DataFrame:
        """Read the rows from earlier batches with ``epoch_s >= since_s``."""
        spark = self._folder.spark
        parts = self._note(batch_id)["parts"]
        paths = [
            str(self._part(batch))
            for batch, until_s in parts.items()
            if until_s >= since_s
        ]
        if not paths:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema).parquet(*paths).filter(col("epoch_s") >= since_s)
        )

    def append(
        self,
        batch_id: int,
        rows: DataFrame | None,
        since_s: int,
        until_s: int,
        **progress: object,
    ) -> None:
        """Append ``rows``, which must have ``epoch_s <= until_s``, and expire rows older than ``since_s``."""
        previous_parts = self._note(batch_id)["parts"]
        if not self._part(batch_id).exists():
            parts = {
                batch: max_epoch_s
                for batch, max_epoch_s in previous_parts.items()
                if max_epoch_s >= since_s
            }
            with publishing(self._folder, self._part(batch_id).name) as staging_path:
                if rows is not None and since_s <= until_s:
                    last_id = max(parts, key=int, default="")
                    if (
                        self._part(last_id) in self._written
                        and self._part(last_id).size_bytes() < SMALL_BYTES
                    ):
                        rows = rows.union(
                            self._folder.spark.read.schema(rows.schema).parquet(
                                str(self._part(last_id))
                            )
                        )
                        until_s = max(until_s, parts.pop(last_id))
                    rows.filter(col("epoch_s") >= since_s).hint(
                        "rebalance"
                    ).write.parquet(str(staging_path))
                    parts[str(batch_id)] = until_s
                (staging_path / METADATA_FILE).write_text(
                    json.dumps({"parts": parts, "progress": progress})
                )
            self._written.add(self._part(batch_id))
        for batch in self._batches_before(batch_id)[:-1]:
            if str(batch) not in previous_parts:
                self._written.release(self._part(batch))
        self._note.cache_clear()
