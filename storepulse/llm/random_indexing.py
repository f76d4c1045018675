"""Train word vectors in a single pass using random indexing (Kanerva, Kristoferson and Holst, 2000).

Each word has a fixed, sparse index vector with a few random +1/-1 entries. Its context vector is the sum of its
neighbours' index vectors. Words are hashed into a fixed number of buckets, so the table does not grow with the corpus.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storepulse.llm.texts import WHITESPACE, Texts, Tokens, iter_text_chunks, text_bytes

NONZEROS = 4
WORD_BATCH_SIZE = 4096


def _tokenize_and_hash(texts: Texts, num_buckets: int) -> tuple[Tokens, np.ndarray]:
    """Return the word tokens and their hash buckets. Runs of punctuation are separate tokens."""
    is_space = texts.among(WHITESPACE)
    is_punct = texts.among(string.punctuation.encode())
    words = texts.cut(
        (is_space[1:] != is_space[:-1]) | (is_punct[1:] != is_punct[:-1]),
        dropped=is_space,
    )
    return words, (words.hashes() % num_buckets).astype(np.intp)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hash bucket."""

    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 2 * self.table.shape[1]

    def pool(self, texts: Texts) -> np.ndarray:
        """Return the mean word vector and the mean element-wise product of adjacent vectors for each full text."""
        words, buckets = _tokenize_and_hash(texts, len(self.table))
        pooled = np.zeros((len(texts), 2, self.table.shape[1]), np.float32)
        for (sums, products), (start, end) in zip(pooled, pairwise(words.offsets)):
            for batch_start in range(start, end, WORD_BATCH_SIZE):
                vectors = self.table.take(
                    buckets[batch_start : min(batch_start + WORD_BATCH_SIZE + 1, end)],
                    axis=0,
                )
                sums += vectors[:WORD_BATCH_SIZE].sum(axis=0)
                products += np.einsum("ij,ij->j", vectors[1:], vectors[:-1])
        pooled /= np.maximum(words.counts(), 1)[:, None, None]
        return pooled.reshape(len(texts), -1)


def train_word_vectors(
    docs: DataFrame, num_buckets: int = 2**15, dimensions: int = 64, seed: int = 0
) -> WordVectors:
    """Train word vectors by summing each word's contexts over the corpus and combining them with its index vector.

    The sums are integers, so the result does not depend on how the corpus is partitioned. Null texts are ignored.
    """
    rng = np.random.default_rng(seed)
    nonzero_dims = np.argsort(rng.random((num_buckets, dimensions)), axis=1)[
        :, :NONZEROS
    ].T.astype(np.int16)
    signs = rng.choice(np.array([-1, 1]), nonzero_dims.shape)
    dim_cols = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_buckets, dimensions), np.int64)
        for _, texts in iter_text_chunks(batches):
            words, buckets = _tokenize_and_hash(texts, num_buckets)
            pairs = np.flatnonzero(np.diff(words.owners()) == 0)
            # Rotate the left neighbour's index vector by one to distinguish left from right context.
            for shift, (word, neighbour) in enumerate(
                [
                    (buckets[pairs], buckets[pairs + 1]),
                    (buckets[pairs + 1], buckets[pairs]),
                ]
            ):
                for dim, sign in zip((nonzero_dims + shift) % dimensions, signs):
                    np.add.at(
                        sums.reshape(-1),
                        word * dimensions + dim[neighbour],
                        sign[neighbour],
                    )
        active_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [active_buckets, *sums[active_buckets].T], ["row", *dim_cols]
        )

    partial_sums = docs.select(text_bytes()).mapInArrow(
        sum_contexts, ", ".join(f"{name} long" for name in ["row", *dim_cols])
    )
    active_buckets, *totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("row").sum(*dim_cols).toArrow().columns
    )
    contexts, index_vectors = np.zeros((2, num_buckets, dimensions))
    contexts[active_buckets] = np.transpose(totals)
    np.put_along_axis(index_vectors, nonzero_dims.T, signs.T, axis=1)
    # Project out the component shared by all contexts, since it carries no word-specific information.
    mean_direction = _l2_normalise(contexts.sum(axis=0))
    contexts -= np.outer(contexts @ mean_direction, mean_direction)
    return WordVectors(
        _l2_normalise(_l2_normalise(contexts) + _l2_normalise(index_vectors)).astype(
            np.float32
        )
    )
