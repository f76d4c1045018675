"""Executor-side text utilities: size-bounded chunks of UTF-8 bytes with vectorised tokenization."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 2**20
WHITESPACE = b" \t\n\v\f\r"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LONG_TOKEN_BYTES = 32
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers using the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    windows = np.ones(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        windows = windows * GOLDEN_RATIO + hashes[shift : shift + len(windows)]
    return mix64(windows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def take_slices(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices of ``values`` selected by ``indices`` and return them with their new offsets."""
    selected = pa.LargeListArray.from_arrays(offsets, values).take(indices)
    return selected.values.to_numpy(), selected.offsets.to_numpy()


@dataclass
class Tokens:
    """Token spans over ``data``. The tokens of text ``i`` have indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per token. Vectorised over 8-byte blocks; only long tokens are hashed individually."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes, pending = lengths.astype(np.uint64) * GOLDEN_RATIO, slice(None)
        for offset in range(0, LONG_TOKEN_BYTES, 8):
            block = uint64_view[self.starts[pending] + offset] & LOW_BYTE_MASKS.take(
                lengths[pending] - offset, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] + block)
            pending = np.flatnonzero(lengths > offset + 8)
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
            for i in pending
        ]
        return hashes


@dataclass
class Texts:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(array: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return Texts(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end].tobytes() for start, end in pairwise(self.offsets))

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        return np.frombuffer(
            self.data.tobytes().translate(
                bytes(byte in byte_set for byte in range(256))
            ),
            bool,
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.among(byte_set)), self.offsets)
        )

    def cut(self, split_mask: np.ndarray, dropped: np.ndarray | None = None) -> Tokens:
        """Split between adjacent bytes where ``split_mask`` is true, omitting tokens whose first byte is ``dropped``."""
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        selected = (
            slice(None)
            if dropped is None
            else np.flatnonzero(~dropped[boundaries[:-1]])
        )
        starts = boundaries[:-1][selected]
        return Tokens(
            self.data,
            starts,
            boundaries[1:][selected],
            np.searchsorted(starts, self.offsets),
        )

    def split(self, separators: bytes = WHITESPACE) -> Tokens:
        """Split the texts on runs of ``separators`` (whitespace by default)."""
        is_separator = self.among(separators)
        return self.cut(is_separator[1:] != is_separator[:-1], dropped=is_separator)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous chunks whose ``sizes`` sum to about ``limit``. Individual rows are never split."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield ``(chunk, texts)`` pairs, each holding about ``limit`` bytes of ``text``."""
    for batch in batches:
        for chunk in split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield chunk, Texts.of(chunk["text"])


def map_texts(
    docs: DataFrame,
    func: Callable[[Texts], Sequence],
    output_ddl: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` per chunk, returning each document's ``passthrough_cols`` and then the ``output_ddl`` columns."""
    schema = StructType(
        [*docs.select(*passthrough_cols).schema, *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            yield pa.record_batch(
                [*chunk.columns[:-1], *func(texts)], schema=arrow_schema
            )

    return docs.select(*passthrough_cols, text_bytes()).mapInArrow(map_batches, schema)
