"""Tests for circulant MinHash and near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from storepulse.llm import near_duplicates, queries
from storepulse.llm.minhash import CirculantMinHash
from storepulse.llm.near_duplicates import find_near_duplicates
from storepulse.llm.texts import mix64
from storepulse.storage import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows


def brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def get_shingles(text):
        words = split_words(text)
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        }

    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    min_ids = {doc_id: min(group) for doc_id, group in groups.items()}
    return [
        (
            key,
            len(get_shingles(text)),
            min_ids.get(key),
            key is not None and min_ids[key] == key,
        )
        for key, text in rows
    ]


def test_signature_values_are_minima_under_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=4, rows=3, universe_bits=6)
    initial_perm, circulant_perm = minhash.permutations()
    hashes = mix64(np.arange(9))
    expected = [
        np.roll(circulant_perm, shift)[initial_perm[hashes >> 58]].min()
        for shift in range(1, 13)
    ]
    assert minhash.signatures([hashes], initial_perm, circulant_perm).tolist() == [
        expected
    ]


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = CirculantMinHash()
    hash_sets = [
        mix64(np.arange(1800) + 10_000 * pair + shift)
        for pair in range(50)
        for shift in (0, 200)
    ]
    signatures = minhash.signatures(hash_sets, *minhash.permutations())
    matches = (signatures[::2] == signatures[1::2]).reshape(
        50, minhash.bands, minhash.rows
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.02)
    assert matches.all(axis=2).any(axis=1).all()


def test_groups_match_brute_force_with_sort_merge_joins(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "join_side", lambda table: table.rows.hint("merge")
    )
    rng = random.Random(3)
    original = generate_words(rng, 150)
    passage = generate_words(rng, 60)
    long_doc = generate_words(rng, 30_000)
    unique_words = [f"w{i}" for i in range(14)]
    texts = [
        *(replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(50)),
        *(passage + generate_words(rng, rng.randint(1, 25)) for _ in range(60)),
        *(long_doc[8 * step : 100 + 8 * step] for step in range(12)),
        *(long_doc, replace_random_words(rng, long_doc, 300), long_doc[:20_000]),
        # These have 10, 8 and 6 shingles: the first two are exactly at the Jaccard similarity threshold.
        *(unique_words, unique_words[:12], unique_words[:10]),
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], (None, texts[0])]
    assert_rows(find_near_duplicates(documents(spark, rows)), brute_force(rows, 5))


def test_finds_all_duplicates_in_skewed_bucket_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    pair_counts = []
    confirm = near_duplicates._confirmed

    def count_and_confirm(pairs, *args):
        saved = scratch.save(pairs, "pairs")
        pair_counts.append(saved.count)
        return confirm(saved.rows, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    boilerplate = generate_words(rng, 60)
    texts = [boilerplate + generate_words(rng, 40) for _ in range(300)]
    rows = list(
        enumerate(
            map(
                " ".join,
                texts + [replace_random_words(rng, words, 1) for words in texts[:10]],
            )
        )
    )
    # A 1-bit hash universe gives every text the same signature.
    single_bucket = CirculantMinHash(bands=1, rows=1, universe_bits=1)
    assert_rows(
        find_near_duplicates(documents(spark, rows), minhash=single_bucket),
        brute_force(rows, 5),
    )
    assert sum(pair_counts) < 2 * len(rows)


def test_bucket_and_shingle_joins_respect_session_broadcast_threshold(
    spark, monkeypatch, capsys
):
    def explain_and_save(df, purpose):
        df.explain()
        return scratch.save(df, purpose)

    monkeypatch.setattr(near_duplicates, "save", explain_and_save)
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [generate_words(rng, 100) for _ in range(4)]
    rows = list(
        enumerate(
            map(
                " ".join,
                texts + [replace_random_words(rng, words, 1) for words in texts],
            )
        )
    )
    single_bucket = CirculantMinHash(bands=1, rows=1, universe_bits=1)
    assert_rows(
        find_near_duplicates(documents(session, rows), minhash=single_bucket),
        brute_force(rows, 5),
    )
    plans = capsys.readouterr().out
    for join_key in ("bucket", "shingle"):
        assert (
            f"SortMergeJoin [{join_key}#" in plans
            and f"BroadcastHashJoin [{join_key}#" not in plans
        )


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    groups = queries.near_duplicate_groups(spark, sample_dir)
    assert (
        assert_matches_sql(groups, queries.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
        > groups.filter("kept").count()
    )
