"""A sharded n-gram language model with Good-Turing discounting and backoff (Katz, 1987).

Every n-gram in the training texts is counted and stored. Each order has two tables, hash-partitioned by context: the
n-gram counts, and each context's total and backoff weight. Scoring routes each token's n-gram to its shard. If the
n-gram is unseen, the shard applies the context's backoff weight and forwards the shorter n-gram to the order below.

Frequent n-grams are also broadcast to every task, so they are scored without a shuffle. Each accounts for more than a
fixed fraction of the corpus, so their number is bounded regardless of corpus size.
"""

import json
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, log10, nullif

from storepulse.llm.ngrams import (
    MAX_DISCOUNTED_COUNT,
    HashIndex,
    NgramTable,
    CorpusSummary,
    context_keys,
    apply_discounts,
    good_turing_discounts,
    ngram_keys,
    sum_by_key,
)
from storepulse.llm.packets import PACKET_SCHEMA, Bundles, Exchange, map_packets
from storepulse.llm.texts import iter_text_chunks, mix64, text_bytes
from storepulse.session import get_fanout_partition_count
from storepulse.storage.paths import SharedPath
from storepulse.storage.scratch import new_scratch_path

# Packet kinds. A shard receives its stored packets (COUNTS and CONTEXTS) first.
COUNTS, CONTEXTS, NGRAMS, WORDS, SUMS = range(5)
SCORE_FIELDS = ("n_tokens", "n_known", "log_counts", "score")
NO_ID = -(2**63)
BLOCK_BYTES = 6 * 2**20
MIN_SHARD_BYTES = 2**20
SETTINGS_FILE = "_settings.json"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Packets = Iterator[pa.RecordBatch]


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a query's shuffle files as soon as its output is written."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def _load_broadcast(broadcast: Broadcast) -> object:
    return pickle.loads(zstandard.decompress(broadcast.value))


class _SharedBroadcast:
    """A wrapper that unpickles as ``value`` in a task, so closures share one broadcast instead of a copy each."""

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(
            zstandard.compress(cloudpickle.dumps(value))
        )

    def __reduce__(self) -> tuple:
        return _load_broadcast, (self._broadcast,)


def _aggregate_bundles(
    bundles: Bundles,
    n_keys: int,
    key_fn: Callable[[np.ndarray], np.ndarray],
    dtype: type,
) -> np.ndarray:
    """Sum records grouped by their first ``n_keys`` fields, keeping only the running sums and one bundle in memory."""
    acc: list[np.ndarray] = []
    for _, records in bundles:
        records = np.hstack([*acc, records])
        acc = [
            sum_by_key(
                key_fn(records[:n_keys]), records[:n_keys], records[n_keys:].view(dtype)
            )
        ]
    return acc[0]


def _select_records(
    packets: DataFrame, n_fields: int, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``transform`` to the stored records and return the result as bigint columns ``f0``, ``f1`` and so on."""
    names = [f"f{index}" for index in range(n_fields)]
    schema = ", ".join(f"{name} long" for name in names)
    return map_packets(
        packets,
        lambda records: pa.record_batch(list(transform(records).view(np.int64)), names),
        schema,
    )


def _fetch(
    packets: DataFrame, n_fields: int, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    table = _select_records(
        packets, n_fields, lambda records: records.compress(predicate(records), axis=1)
    ).toArrow()
    return np.vstack([column.to_numpy() for column in table.columns]).view(np.uint64)


def _count_statistics(counts: DataFrame) -> tuple[np.ndarray, int, int]:
    """Return the Good-Turing discounts, total count and number of distinct n-grams for a counts table."""

    def build_histogram(records: np.ndarray) -> np.ndarray:
        capped = np.minimum(records[-1:], MAX_DISCOUNTED_COUNT + 2)
        return sum_by_key(
            capped[0], capped, np.vstack([np.ones_like(capped), records[-1]])
        )

    bins = (
        _select_records(counts, 3, build_histogram)
        .groupBy("f0")
        .sum("f1", "f2")
        .collect()
    )
    count_of_counts = {count: size for count, size, _ in bins}
    return (
        good_turing_discounts(count_of_counts),
        sum(total for _, _, total in bins),
        sum(count_of_counts.values()),
    )


def _emit_score_updates(
    summary: CorpusSummary, doc_ids: np.ndarray, **increments: np.ndarray | int
) -> pa.RecordBatch:
    """Sum ``increments`` to any of the ``SCORE_FIELDS`` per document and route the partial sums by document id."""
    encoded = pa.array(doc_ids).dictionary_encode()
    unique_ids = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    sums = np.zeros((len(SCORE_FIELDS), len(unique_ids)))
    for name, values in increments.items():
        sums[SCORE_FIELDS.index(name)] = np.bincount(
            indices, np.broadcast_to(values, indices.shape), len(unique_ids)
        )
    records = np.vstack([unique_ids, sums.view(np.uint64)]).take(
        np.argsort(unique_ids), axis=1
    )
    return summary.exchange.send(
        SUMS, mix64(records[0]) % summary.exchange.shards, records
    )


def _score_or_route_ngrams(
    summary: CorpusSummary, ngrams: np.ndarray, doc_ids: np.ndarray
) -> Packets:
    """Score frequent n-grams locally and route the rest to their shards.

    Backoff ends below unigrams, where only the unknown word remains and adds nothing further to the score.
    """
    if len(ngrams):
        probabilities = summary.frequent[len(ngrams) - 1].probabilities(ngrams)
        hits = np.flatnonzero(probabilities)
        misses = np.flatnonzero(probabilities == 0)
        yield _emit_score_updates(
            summary, doc_ids[hits], score=np.log10(probabilities[hits])
        )
        misses = misses[np.argsort(ngram_keys(ngrams.take(misses, axis=1)))]
        requests = np.vstack([ngrams.take(misses, axis=1), doc_ids[misses]])
        yield summary.exchange.send(NGRAMS, summary.shards_of(requests[:-1]), requests)


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model whose tables are stored in ``folder``. Create one with :meth:`train` or :meth:`load`.

    Texts are split on ASCII whitespace, ASCII letters are lowercased, and each text gets one end token. All unseen
    words map to a single unknown word, which receives the mass left over by unigram discounting. A context with no
    leftover mass has its total incremented by one, so the probabilities for any context are nonzero and sum to 1.
    """

    folder: SharedPath
    summary: CorpusSummary
    max_frequent: int

    @staticmethod
    def train(
        docs: DataFrame,
        order: int = 2,
        folder: str | None = None,
        shard_bytes: int = 8 * 2**20,
        max_frequent: int = 2**21,
    ) -> "KatzModel":
        """Count all n-grams up to ``order`` in the full texts and write the model to a new ``folder``.

        One shard is created per ``shard_bytes`` of text. An n-gram is frequent if it occurs more than once per
        ``max_frequent`` tokens. Neither setting affects scores. Null texts are treated as empty, and rows are not
        deduplicated.
        """
        spark = docs.sparkSession
        texts = docs.select(text_bytes())
        total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
        cores = spark.sparkContext.defaultParallelism
        # Shards exchange data all-to-all, so using more than the input needs would only create many tiny packets.
        shards = max(
            -(-total_bytes // shard_bytes),
            min(cores, -(-total_bytes // MIN_SHARD_BYTES)),
        )
        path = SharedPath(spark, folder or new_scratch_path(spark, "katz"))
        model = KatzModel(
            path,
            CorpusSummary(Exchange(shards, get_fanout_partition_count(spark))),
            max_frequent,
        )
        with _eager_shuffle_cleanup(spark):
            for n in range(1, order + 1):
                model._count(texts, n).write.parquet(model._path(n, "counts"))
                statistics = _count_statistics(model._table(n, "counts"))
                model._normalise(n, statistics[0]).write.parquet(
                    model._path(n, "contexts")
                )
                model = model._with_order(n, *statistics)
        (path / SETTINGS_FILE).write_text(
            json.dumps({"order": order, "shards": shards, "max_frequent": max_frequent})
        )
        return model

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "KatzModel":
        path = SharedPath(spark, folder)
        settings = json.loads((path / SETTINGS_FILE).read_text())
        exchange = Exchange(settings["shards"], get_fanout_partition_count(spark))
        model = KatzModel(path, CorpusSummary(exchange), settings["max_frequent"])
        for n in range(1, settings["order"] + 1):
            model = model._with_order(n, *_count_statistics(model._table(n, "counts")))
        return model

    @cached_property
    def _summary_in_tasks(self) -> _SharedBroadcast:
        return _SharedBroadcast(self.folder.spark, self.summary)

    def _path(self, n: int, table: str) -> str:
        return str(self.folder / table / f"order={n}")

    def _table(self, n: int, table: str) -> DataFrame:
        return self.folder.spark.read.schema(PACKET_SCHEMA).parquet(
            self._path(n, table)
        )

    def _with_order(
        self, n: int, discounts: np.ndarray, n_tokens: int, n_distinct: int
    ) -> "KatzModel":
        """Return a copy of this model whose summary includes the frequent n-grams stored for order ``n``."""
        threshold = n_tokens // self.max_frequent
        counts = _fetch(
            self._table(n, "counts"), n + 1, lambda batch: batch[-1] > threshold
        )
        contexts = _fetch(
            self._table(n, "contexts"),
            n + 1,
            lambda batch: (batch[-2].view(float) > threshold) | ~batch[:-2].any(axis=0),
        )
        summary = self.summary
        if n == 1:
            words = counts[0, np.lexsort(counts)[::-1]]
            ranks = np.where(words > 0, np.arange(len(words), dtype=np.uint64) + 1, 0)
            summary = replace(
                summary,
                tokens=n_tokens,
                vocabulary=n_distinct,
                ranks=HashIndex(words, ranks, 0),
            )
            counts[0] = summary.codes(counts[0])
        frequent = (*summary.frequent, NgramTable(counts, contexts, discounts))
        return replace(self, summary=replace(summary, frequent=frequent))

    def _count(self, texts: DataFrame, n: int) -> DataFrame:
        summary = self._summary_in_tasks
        exchange = self.summary.exchange

        def emit_partial_counts(batches: Iterable[pa.RecordBatch]) -> Packets:
            for _, chunk in iter_text_chunks(batches, BLOCK_BYTES):
                ngrams, _ = summary.ngrams(chunk, n)
                counts = sum_by_key(
                    ngram_keys(ngrams), ngrams, np.ones_like(ngrams[:1])
                )
                yield exchange.send(COUNTS, summary.shards_of(counts[:-1]), counts)

        def merge_counts(shard: int, bundles: Bundles) -> Packets:
            yield exchange.keep(
                COUNTS, shard, _aggregate_bundles(bundles, n, ngram_keys, np.uint64)
            )

        return exchange.receive(
            texts.mapInArrow(emit_partial_counts, PACKET_SCHEMA), merge_counts
        )

    def _consult(
        self,
        n: int,
        requests: DataFrame,
        handler: Callable[[NgramTable, int, np.ndarray], Packets],
    ) -> DataFrame:
        """Run ``handler`` on each shard's ``requests``, one bundle at a time, using its table for order ``n``."""
        summary = self._summary_in_tasks

        def serve(_: int, bundles: Bundles) -> Packets:
            frequent = summary.frequent[n - 1]
            stored = {
                COUNTS: [np.zeros((n + 1, 0), np.uint64)],
                CONTEXTS: [frequent.contexts],
            }
            for kind, records in bundles:
                if kind in stored:
                    stored[kind].append(records)
                    continue
                table = NgramTable(
                    np.hstack(stored.pop(COUNTS)),
                    np.hstack(stored.pop(CONTEXTS)),
                    frequent.discounts,
                )
                for request in chain([(kind, records)], bundles):
                    yield from handler(table, *request)

        return self.summary.exchange.receive(
            requests, serve, self._table(n, "counts").union(self._table(n, "contexts"))
        )

    def _normalise(self, n: int, discounts: np.ndarray) -> DataFrame:
        """Compute each context's total and backoff weight (leftover mass / lower-order mass of its unseen words)."""
        summary = self._summary_in_tasks
        exchange = self.summary.exchange

        def emit_sums(
            contexts: np.ndarray,
            total: np.ndarray | int,
            leftover: np.ndarray | int,
            lower_mass: np.ndarray,
        ):
            values = np.array(np.broadcast_arrays(total, leftover, lower_mass), float)
            sums = sum_by_key(context_keys(contexts), contexts, values)
            return exchange.send(SUMS, summary.home_of(sums[:-3]), sums)

        def emit_count_sums(records: np.ndarray) -> pa.RecordBatch:
            counts = records[-1]
            lower_mass = (
                summary.frequent[-1].probabilities(records[1:-1])
                if n > 1
                else np.zeros(len(counts))
            )
            return emit_sums(
                records[:-2],
                counts,
                counts - apply_discounts(counts, discounts),
                lower_mass,
            )

        def request_lower_mass(records: np.ndarray) -> pa.RecordBatch:
            rare_ngrams = records[:-1].compress(
                summary.frequent[-1].counts(records[1:-1]) == 0, axis=1
            )
            return exchange.send(
                NGRAMS, summary.shards_of(rare_ngrams[1:]), rare_ngrams
            )

        def emit_lower_mass(table: NgramTable, _: int, ngrams: np.ndarray) -> Packets:
            yield emit_sums(ngrams[:-1], 0, 0, table.probabilities(ngrams[1:]))

        def compute_backoff_weights(shard: int, bundles: Bundles) -> Packets:
            sums = _aggregate_bundles(bundles, n - 1, context_keys, float)
            total, leftover, lower_mass = sums[-3:].view(float)
            total = total + (leftover == 0)
            leftover = leftover + (leftover == 0)
            context_stats = np.array([total, leftover / total / (1 - lower_mass)])
            yield exchange.keep(
                CONTEXTS, shard, np.vstack([sums[:-3], context_stats.view(np.uint64)])
            )

        counts = self._table(n, "counts")
        subtotals = map_packets(counts, emit_count_sums)
        if n > 1:
            subtotals = subtotals.union(
                self._consult(
                    n - 1, map_packets(counts, request_lower_mass), emit_lower_mass
                )
            )
        return exchange.receive(subtotals, compute_backoff_weights)

    def _tallies(self, docs: DataFrame) -> DataFrame:
        """Compute the ``SCORE_FIELDS`` for each ``doc_id``."""
        summary = self._summary_in_tasks
        exchange = self.summary.exchange

        def scan_docs(batches: Iterable[pa.RecordBatch]) -> Packets:
            for rows, chunk in iter_text_chunks(batches, BLOCK_BYTES):
                ngrams, lengths = summary.ngrams(chunk, len(summary.frequent))
                doc_ids = np.repeat(
                    rows["doc_id"].fill_null(NO_ID).to_numpy().view(np.uint64), lengths
                )
                counts = summary.frequent[0].counts(ngrams[-1:])
                yield _emit_score_updates(
                    summary,
                    doc_ids,
                    n_tokens=1,
                    n_known=counts > 0,
                    log_counts=np.log10(counts + 1),
                )
                yield from _score_or_route_ngrams(summary, ngrams, doc_ids)

        def handle_request(
            n: int, table: NgramTable, kind: int, records: np.ndarray
        ) -> Packets:
            ngrams, doc_ids = records[:-1], records[-1]
            if kind == NGRAMS:
                factors = table.probabilities(ngrams)
                unseen = np.flatnonzero(factors == 0)
                factors[unseen] = table.backoff_weights(ngrams.take(unseen, axis=1))
                yield _emit_score_updates(summary, doc_ids, score=np.log10(factors))
                yield from _score_or_route_ngrams(
                    summary, ngrams[1:].take(unseen, axis=1), doc_ids[unseen]
                )
                if n == len(summary.frequent):
                    # An n-gram with a rare word is never frequent, so every word still missing its count gets here.
                    rare_words = records[-2:].compress(
                        summary.frequent[0].counts(ngrams[-1:]) == 0, axis=1
                    )
                    yield from handle_request(n, table, WORDS, rare_words)
            elif kind == WORDS and n > 1:
                yield exchange.send(WORDS, summary.shards_of(ngrams), records)
            elif kind == WORDS:
                counts = table.counts(ngrams)
                yield _emit_score_updates(
                    summary,
                    doc_ids,
                    n_known=counts > 0,
                    log_counts=np.log10(counts + 1),
                )
            else:
                yield _emit_score_updates(
                    summary,
                    records[0],
                    **dict(zip(SCORE_FIELDS, records[1:].view(float))),
                )

        def sum_scores(_: int, bundles: Bundles) -> Packets:
            sums = _aggregate_bundles(bundles, 1, ngram_keys, float)
            yield pa.record_batch(
                [sums[0].view(np.int64), *sums[1:].view(float)],
                ["doc_id", *SCORE_FIELDS],
            )

        packets = docs.select(col("doc_id").cast("long"), text_bytes()).mapInArrow(
            scan_docs, PACKET_SCHEMA
        )
        for n in range(len(self.summary.frequent), 0, -1):
            packets = self._consult(n, packets, partial(handle_request, n))
        return exchange.receive(
            packets,
            sum_scores,
            schema="doc_id long" + "".join(f", {name} double" for name in SCORE_FIELDS),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``add_one_score``, ``score`` and ``perplexity`` for each ``doc_id``.

        ``score`` is the log10 probability of the full text, including its end token. ``add_one_score`` is the same
        under a baseline unigram model with add-one smoothing. ``n_known`` counts the tokens seen in training.

        A null text is treated as empty and has only its end token. Rows with the same id, including null, are
        aggregated as one document. A model trained on no rows gives every text a score of 0.
        """
        smoothed_total = self.summary.tokens + self.summary.vocabulary + 1
        add_one_score = col("log_counts") - col("n_tokens") * log10(lit(smoothed_total))
        return self._tallies(docs).select(
            nullif("doc_id", lit(NO_ID)).alias("doc_id"),
            col("n_tokens").cast("long"),
            col("n_known").cast("long"),
            add_one_score.alias("add_one_score"),
            "score",
            F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
        )
