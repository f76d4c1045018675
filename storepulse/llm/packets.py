"""Shuffle large numbers of small records by packing thousands into each Spark row.

Storing each n-gram in its own row would take several times the space of the source text. Instead, records are the
columns of a matrix of 64-bit integers, and records for the same shard are shuffled together as a compressed packet.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

PACKET_SCHEMA = "shard long, kind long, payload binary"
PACKET_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "kind": pa.int64(), "payload": pa.binary()}
)
PACKET_RECORDS = 2**15
BUNDLE_RECORDS = 2**20

# Size-bounded (kind, records) batches, in ascending order of kind.
Bundles = Iterator[tuple[int, np.ndarray]]
Handler = Callable[[int, Bundles], Iterator[pa.RecordBatch]]


def _pack(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialise records with each byte plane of each field in its own block, so that small values compress well.

    Records are first grouped by which fields exceed 32 bits, which keeps the zero bytes of small values contiguous.
    """
    large_field_mask = np.packbits(records >> 32 > 0, axis=0)[0]
    records = records.take(np.argsort(large_field_mask, kind="stable"), axis=1)
    planes = records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
    stream = compressor.compressobj(size=records.nbytes)
    chunks = [bytes([len(records)])]
    for plane in np.ascontiguousarray(planes).reshape(-1, records.shape[1]):
        chunks += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, stream.flush()])


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for shard, kind, payload in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["payload"]
        ):
            data = payload.as_py()
            planes = np.frombuffer(decompressor.decompress(data[1:]), np.uint8).reshape(
                data[0], 8, -1
            )
            yield shard, kind, np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(
                np.uint64
            )[:, :, 0]


def _bundle_packets(packets: Iterable[tuple[int, int, np.ndarray]]) -> Bundles:
    for kind, kind_packets in groupby(packets, itemgetter(1)):
        buffer, n_buffered = [], 0
        for _, _, records in kind_packets:
            if n_buffered >= BUNDLE_RECORDS:
                bundle = np.hstack(buffer)
                buffer = []
                n_buffered = 0
                yield kind, bundle
            buffer.append(records)
            n_buffered += records.shape[1]
        bundle, buffer = np.hstack(buffer), []
        yield kind, bundle


def map_packets(
    packets: DataFrame,
    handler: Callable[[np.ndarray], pa.RecordBatch],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply ``handler`` to each bundle of same-kind records, without a shuffle."""
    return packets.mapInArrow(
        lambda batches: (
            handler(records) for _, records in _bundle_packets(_unpack(batches))
        ),
        schema,
    )


@dataclass(frozen=True)
class Exchange:
    """Shuffles records into ``shards`` numbered shards, using ``tasks`` tasks that each process one shard at a time.

    Each map task writes to at most ``fan_out`` shard ranges. If there are more shards than that, additional shuffle
    stages narrow the ranges, so packets stay full regardless of job size.
    """

    shards: int
    tasks: int
    fan_out: int = 2048

    def _widths(self) -> list[int]:
        """Return the width of a packet's destination shard range at each shuffle stage."""
        widths = [1]
        while widths[0] * self.fan_out < self.shards:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _packets(
        self, kind: int, shard_ids: np.ndarray, records: np.ndarray, width: int
    ) -> pa.RecordBatch:
        if width > 1:
            records = np.vstack([records, shard_ids])
        # Range indices span at most fan_out values, so they can be cast to 16 bits and sorted in linear time.
        order = np.argsort((shard_ids // width).astype(np.uint16), kind="stable")
        destinations = (shard_ids[order] // width * width).astype(np.int64)
        # Entropy coding provides nearly all of the compression, so minimise the time spent searching for matches.
        params = zstandard.ZstdCompressionParameters.from_level(
            1, hash_log=6, min_match=7
        )
        compressor = zstandard.ZstdCompressor(compression_params=params)
        rows = [
            {
                "shard": destinations[start],
                "kind": kind,
                "payload": _pack(records.take(indices, axis=1), compressor),
            }
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(destinations, prepend=-1)), len(order)]
            )
            for indices in np.split(
                order[start:end], range(PACKET_RECORDS, end - start, PACKET_RECORDS)
            )
        ]
        return pa.RecordBatch.from_pylist(rows, PACKET_ARROW_SCHEMA)

    def send(
        self, kind: int, shard_ids: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        """Build packets that route each record to its destination shard."""
        return self._packets(kind, shard_ids, records, self._widths()[0])

    def keep(self, kind: int, shard: int, records: np.ndarray) -> pa.RecordBatch:
        """Build packets for one shard of a stored table."""
        return self._packets(
            kind, np.full(records.shape[1], shard, np.uint64), records, 1
        )

    def _relay(self, width: int, _: int, bundles: Bundles) -> Iterator[pa.RecordBatch]:
        return (
            self._packets(kind, records[-1], records[:-1], width)
            for kind, records in bundles
        )

    def _shuffle(
        self, packets: DataFrame, width: int, handler: Handler, schema: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, shard_packets in groupby(_unpack(batches), itemgetter(0)):
                yield from handler(shard, _bundle_packets(shard_packets))

        n_tasks = min(self.tasks, self.shards)
        # Choose the relay task from the source partition id so that routing is deterministic across task retries.
        task_id = expr(
            f"int((shard + pmod(xxhash64(spark_partition_id()), {width})) * {n_tasks} div {self.shards})"
        )
        partitioned = (
            packets.withColumn("task", task_id)
            .repartitionById(n_tasks, "task")
            .drop("task")
        )
        return partitioned.sortWithinPartitions("shard", "kind").mapInArrow(
            process_partition, schema
        )

    def receive(
        self,
        sent: DataFrame,
        handler: Handler,
        stored: DataFrame | None = None,
        schema: str = PACKET_SCHEMA,
    ) -> DataFrame:
        """Shuffle the ``sent`` and ``stored`` packets to their shards and call ``handler`` on each shard's records."""
        for width, next_width in pairwise(self._widths()):
            sent = self._shuffle(
                sent, width, partial(self._relay, next_width), PACKET_SCHEMA
            )
        return self._shuffle(
            sent if stored is None else sent.union(stored), 1, handler, schema
        )
