"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from storepulse.llm.texts import (
    Texts,
    map_texts,
    mix64,
    lengths_to_offsets,
    window_hashes,
)

SHINGLE_BATCH_SIZE = 1024


def shingle_hashes(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = texts.lower().split()
    word_hashes = words.hashes()
    windows = window_hashes(word_hashes, width)
    for start, end in pairwise(words.offsets):
        if end - start < width:
            yield window_hashes(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(windows[start : end - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def shingle_sets(docs: DataFrame, width: int, passthrough_cols: list[str]) -> DataFrame:
    """Return ``passthrough_cols`` and the hashed ``shingles`` of each document."""

    def compute_shingles(texts: Texts) -> list[pa.Array]:
        sets = list(shingle_hashes(texts, width))
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, sets))),
                np.concatenate(sets).view(np.int64),
            )
        ]

    return map_texts(docs, compute_shingles, "shingles array<bigint>", passthrough_cols)


@lru_cache(maxsize=1)
def _generate_permutations(
    universe_bits: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return tuple(rng.permutation(2**universe_bits).astype(np.uint32) for _ in range(2))


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length ``bands * rows`` from just two permutations of ``2 ** universe_bits`` positions.

    The initial permutation randomises a set's positions. Signature element ``k`` is the minimum over those positions of
    the second permutation, circularly shifted by ``k``. Sets with Jaccard similarity ``s`` share no LSH band with a
    probability of about ``(1 - s ** rows) ** bands``, which by default is one in eight million at 0.8.
    """

    bands: int = 40
    rows: int = 5
    universe_bits: int = 20
    seed: int = 0

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial and circulant permutations. Workers generate them from the seed to avoid shipping them."""
        return _generate_permutations(self.universe_bits, self.seed)

    def signatures(
        self,
        sets: list[np.ndarray],
        initial_perm: np.ndarray,
        circulant_perm: np.ndarray,
    ) -> np.ndarray:
        """Return the signature matrix, with one row per set of hashes."""
        length = self.bands * self.rows
        # A position's shifted values immediately precede it, so they can be read as one contiguous slice.
        shifts = sliding_window_view(
            np.concatenate([circulant_perm[-length:], circulant_perm]), length
        )
        min_hashes = np.full((len(sets), length), len(circulant_perm), np.uint32)
        for signature, hashes in zip(min_hashes, sets):
            positions = initial_perm[hashes >> (64 - self.universe_bits)]
            for start in range(0, len(positions), SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    shifts[positions[start : start + SHINGLE_BATCH_SIZE]].min(axis=0),
                    out=signature,
                )
        return min_hashes[:, ::-1]

    def sketch(self, docs: DataFrame, width: int) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, a 128-bit shingle set digest as two longs, and one LSH bucket per band."""

        def sketch_batch(texts: Texts) -> list:
            sets = list(shingle_hashes(texts, width))
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
            )
            banded = self.signatures(sets, *self.permutations()).reshape(
                len(sets), self.bands, self.rows
            )
            buckets = mix64(np.arange(self.bands))
            for row in range(self.rows):
                buckets = mix64(buckets + banded[:, :, row])
            bucket_col = pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * self.bands, buckets.ravel().view(np.int64)
            )
            return [list(map(len, sets)), digests[::2], digests[1::2], bucket_col]

        return map_texts(
            docs,
            sketch_batch,
            "n_shingles long, digest_high long, digest_low long, buckets array<long>",
        )
