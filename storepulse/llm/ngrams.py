"""Per-task data structures for a Katz backoff model: one shard of n-grams and a summary of the frequent ones.

N-grams are stored as the columns of a matrix with one row per word position. Frequent words are encoded by rank, which
compresses well, and all others by a 64-bit hash. Code 0 marks both the start and the end of a text.
"""

from dataclasses import dataclass

import numpy as np

from storepulse.llm.packets import Exchange
from storepulse.llm.texts import GOLDEN_RATIO, Texts, mix64, lengths_to_offsets

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# To limit skew, a frequent context is salted so that it fills at most 1 / PARTS_PER_SHARD of any shard.
PARTS_PER_SHARD = 16


def context_keys(contexts: np.ndarray) -> np.ndarray:
    keys = np.zeros(contexts.shape[1], np.uint64)
    for words in contexts:
        keys = mix64(keys + words)
    return keys


def ngram_keys(grams: np.ndarray) -> np.ndarray:
    """Return a 64-bit key per n-gram. N-grams that share a context and end in a frequent word sort together."""
    return context_keys(grams[:-1]) + grams[-1]


def sum_by_key(keys: np.ndarray, labels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return one record per distinct key, sorted by key: its ``labels``, then its summed ``values`` viewed as uint64."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    starts = np.flatnonzero(
        np.append(len(keys) > 0, sorted_keys[1:] != sorted_keys[:-1])
    )
    sums = np.add.reduceat(values.take(order, axis=1), starts, axis=1)
    return np.vstack([labels.take(order[starts], axis=1), sums.view(np.uint64)])


class HashIndex:
    """An immutable map from 64-bit keys to numbers. Entries are sorted by hash and bucketed by its high bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int):
        hashes = keys * GOLDEN_RATIO
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], values.dtype.type(default))
        self._shift = 63 - len(keys).bit_length()
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=2 ** (64 - self._shift)
        )
        self._starts = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        query_hashes = keys * GOLDEN_RATIO
        positions = self._starts.take(
            (query_hashes >> self._shift).view(np.int64)
        ).astype(np.int64)
        pending = np.flatnonzero(self._hashes.take(positions) < query_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[
                self._hashes.take(positions[pending]) < query_hashes[pending]
            ]
        return self._values.take(
            np.where(self._hashes.take(positions) == query_hashes, positions, -1)
        )


def good_turing_discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Return Katz discount factors indexed by count, starting at 0. The last factor applies to all higher counts.

    A count is not discounted if the corpus is too small or irregular to yield a factor between 0 and 1.
    """
    n = np.array(
        [counts_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)],
        float,
    )
    r = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(all="ignore"):
        cutoff_correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1]
        factors = ((r + 1) * n[r + 1] / (r * n[r]) - cutoff_correction) / (
            1 - cutoff_correction
        )
    return np.array([1, *np.where((factors > 0) & (factors < 1), factors, 1), 1])


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, len(discounts) - 1)]


class NgramTable:
    """A lookup table for a subset of the n-grams of one order.

    Records in ``counts`` hold word codes and a count; those in ``contexts`` hold word codes, a total and a backoff weight.
    """

    def __init__(self, counts: np.ndarray, contexts: np.ndarray, discounts: np.ndarray):
        self.contexts = contexts
        self.discounts = discounts
        self._counts = HashIndex(ngram_keys(counts[:-1]), counts[-1], 0)
        self._totals, self._weights = (
            HashIndex(context_keys(contexts[:-2]), row.view(float), 1)
            for row in contexts[-2:]
        )

    def counts(self, grams: np.ndarray) -> np.ndarray:
        return self._counts[ngram_keys(grams)]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the discounted P(last word | context) for each n-gram, or 0 if the n-gram is not in the table."""
        counts = self.counts(grams)
        seen = np.flatnonzero(counts)
        totals = self._totals[context_keys(grams[:-1].take(seen, axis=1))]
        probabilities = np.zeros(len(counts))
        probabilities[seen] = apply_discounts(counts[seen], self.discounts) / totals
        return probabilities

    def backoff_weights(self, grams: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each n-gram's context. Unseen contexts have weight 1."""
        return self._weights[context_keys(grams[:-1])]


@dataclass(frozen=True)
class CorpusSummary:
    """Statistics shared with every task: corpus size, frequent word ranks and frequent n-grams by order."""

    exchange: Exchange
    tokens: int = 0
    vocabulary: int = 0
    ranks: HashIndex | None = None
    frequent: tuple[NgramTable, ...] = ()

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.ranks[hashes] if self.ranks else hashes
        return np.where(ranks > 0, ranks, hashes)

    def ngrams(self, texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams ending at each word and end-of-text marker, and the n-gram count per text."""
        words = texts.lower().split()
        grams = [np.insert(self.codes(words.hashes()), words.offsets[1:], 0)]
        starts = words.offsets[:-1] + np.arange(len(texts))
        for _ in range(order - 1):
            grams.insert(0, np.roll(grams[0], 1))
            grams[0][starts] = 0
        return np.vstack(grams), words.counts() + 1

    def home_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's primary shard, which stores its total and backoff weight."""
        return context_keys(contexts) % self.exchange.shards

    def shards_of(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard: its context's primary shard, salted by the last word for frequent contexts."""
        n_shards = self.exchange.shards
        contexts = grams[:-1]
        counts = (
            self.frequent[len(contexts) - 1].counts(contexts) if len(contexts) else 0
        )
        n_salts = np.clip(
            np.ceil(counts * (PARTS_PER_SHARD * n_shards / max(self.tokens, 1))),
            1,
            n_shards,
        )
        # The empty and start-of-text contexts are always salted across all shards.
        n_salts = np.where(contexts.any(axis=0), n_salts, n_shards).astype(np.uint64)
        return (self.home_of(contexts) + mix64(grams[-1]) % n_salts) % n_shards
