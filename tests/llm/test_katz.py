"""Tests for the sharded Katz backoff model against a recursive reference implementation."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm import queries
from storepulse.llm.katz import KatzModel
from storepulse.llm.ngrams import HashIndex
from storepulse.llm.packets import Exchange
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words
from tests.support import assert_rows, fetch_rows, collect_rows

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatz:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.tokens(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.how_often = Counter(
            (len(c), count)
            for c, words in self.followers.items()
            for count in words.values()
        )
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def tokens(self, text: str | None) -> list[tuple[tuple, str]]:
        padded = [START] * (self.order - 1) + split_words(text) + [END]
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def discount(self, context_length: int, count: int) -> float:
        n = [self.how_often[context_length, r] for r in range(7)]
        if count > 5 or n[1] in (0, 6 * n[6]):
            return 1
        factor = ((count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return factor if 0 < factor < 1 else 1

    def _seen(self, context: tuple) -> dict[str, float]:
        counts = self.followers.get(context, Counter())
        discounted = {
            word: count * self.discount(len(context), count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        return {word: count / total for word, count in discounted.items()}

    def _weight(self, context: tuple) -> float:
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.seen(context))
            if context
            else 0
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, rows: list[tuple]) -> dict:
        counts = self.followers[()]
        results = defaultdict(lambda: np.zeros(4))
        smoothed_total = counts.total() + len(counts) + 1
        for doc_id, text in rows:
            tokens = self.tokens(text)
            add_one_score = sum(
                log10((counts[word] + 1) / smoothed_total) for _, word in tokens
            )
            score = sum(log10(self.probability(*token)) for token in tokens)
            results[doc_id] += (
                len(tokens),
                sum(word in counts for _, word in tokens),
                add_one_score,
                score,
            )
        return {
            doc_id: pytest.approx(list(sums), rel=1e-9)
            for doc_id, sums in results.items()
        }


def collect_by_doc_id(scores, *columns: str) -> dict:
    rows = collect_rows(scores.select("doc_id", "n_tokens", "n_known", *columns))
    assert len({row[0] for row in rows}) == len(rows)
    return {doc_id: values for doc_id, *values in rows}


def generate_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(generate_words(rng, rng.randint(0, 40), "ka to mi ra"))
        for _ in range(count)
    ]


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceKatz(generate_texts(1, 200), 3)
    assert model.discount(1, 1) < 1
    vocabulary = [*model.followers[()], UNKNOWN]
    for context in [*list(model.followers)[:60], ("ka", UNKNOWN), (UNKNOWN, "ka")]:
        assert sum(
            model.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_saved_trigram_model_matches_reference_scores(spark, tmp_path):
    training = generate_texts(1, 200) + ["always the same"] * 300 + EDGE_CASE_TEXTS[::2]
    KatzModel.train(
        documents(spark, enumerate(training)),
        3,
        str(tmp_path),
        shard_bytes=4000,
        max_frequent=100,
    )
    rows = list(
        enumerate(
            [
                *training[:20],
                *generate_texts(2, 30),
                *EDGE_CASE_TEXTS,
                "always the end",
                "ka to " * 50_000,
            ],
            -3,
        )
    )
    rows += [rows[0], (None, "ka mi"), (None, "to")]
    scores = KatzModel.load(spark, str(tmp_path)).score(documents(spark, rows))
    assert collect_by_doc_id(scores, "add_one_score", "score") == ReferenceKatz(
        training, 3
    ).scores(rows)


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    model = KatzModel.train(documents(spark, []))
    assert_rows(
        model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )
    assert_rows(model.score(documents(spark, [])), [])


def test_query_fits_training_split_and_beats_unigram_baseline_on_held_out_split(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).cache()
    held_out_ids = {row.doc_id for row in scores.filter("held_out").collect()}
    rows = fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 2
    )
    assert collect_by_doc_id(scores, "base_score", "score") == reference.scores(rows)
    assert_rows(
        scores.select("train_tokens").distinct(), [(reference.followers[()].total(),)]
    )
    assert (
        scores.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )
    scores.unpersist()


def test_hash_index_finds_indexed_keys_and_returns_default_for_others():
    random_keys = np.random.default_rng(0).integers(2**64, size=5000, dtype=np.uint64)
    keys = np.append(random_keys, np.arange(99, dtype=np.uint64))
    values = HashIndex(keys[::2], np.arange(len(keys))[::2], -1)[keys]
    assert values.tolist() == [-1 if index % 2 else index for index in range(len(keys))]


def test_exchange_routes_records_to_shards_over_multiple_hops(spark):
    exchange = Exchange(shards=20, tasks=3, fan_out=3)
    numbers = np.arange(100_000, dtype=np.uint64)
    packets = spark.createDataFrame(
        pa.table(exchange.send(0, numbers % 20, numbers[None]))
    )

    def sum_shard(shard, bundles):
        yield pa.record_batch(
            {
                "shard": [shard],
                "total": [sum(int(records.sum()) for _, records in bundles)],
            }
        )

    expected = [(shard, sum(range(shard, 100_000, 20))) for shard in range(20)]
    assert_rows(
        exchange.receive(packets, sum_shard, schema="shard long, total long"), expected
    )
