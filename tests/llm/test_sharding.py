"""Tests for minimax shard assignment against a dynamic programming reference."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from storepulse.llm import queries, sharding
from storepulse.llm.sharding import assign_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows, fetch_rows, collect_rows


def optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    offsets = np.cumsum([0, *sizes])
    range_sizes = np.where(
        offsets[:, None] >= offsets, offsets[:, None] - offsets, offsets[-1]
    )
    best = offsets
    for _ in range(n_shards - 1):
        best = np.maximum(range_sizes, best).min(axis=1)
    return best[-1]


def assert_optimal(
    assignments: list[tuple], rows: list[tuple], n_shards: int
) -> Counter:
    """Assert that (doc_id, size, text_crc32, shard, slot) rows match the input and are optimal; return shard sizes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected_metadata = [
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    ]
    assert Counter(row[:3] for row in assignments) == Counter(expected_metadata)
    digests = {zlib.crc32(data): hashlib.md5(data).digest() for _, data in encoded}
    group_sizes = Counter()
    shard_sizes = Counter()
    slots = defaultdict(list)
    for _, size, crc, shard, slot in assignments:
        group_sizes[digests[crc], shard] += size
        shard_sizes[shard] += size
        slots[shard].append(slot)
    sorted_groups = sorted(group_sizes)
    assert len(group_sizes) == len(digests) and sorted_groups == sorted(
        sorted_groups, key=lambda group: group[1]
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert set(shard_sizes) <= set(range(n_shards))
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [group_sizes[group] for group in sorted_groups], n_shards
    )
    return shard_sizes


@pytest.mark.parametrize(("shards", "copies"), [(7, 3), (5, 2000), (1, 1)])
def test_minimises_max_shard_size_with_few_candidate_boundaries(
    spark, monkeypatch, shards, copies
):
    for name, value in {
        "FIRST_BITS": 3,
        "CLOSER_BITS": 3,
        "CELLS_PER_LOOK": 12,
        "NEIGHBOURS": 1,
    }.items():
        monkeypatch.setattr(sharding, name, value)
    rng = random.Random(shards)
    texts = (
        [f"{number}" * int(rng.lognormvariate(3, 1)) for number in range(800)]
        + EDGE_CASE_TEXTS
        + ["é" * 20] * copies
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    assert_optimal(
        collect_rows(assign_shards(documents(spark, rows), shards)), rows, shards
    )


def test_custom_group_key_sets_order_and_extra_shards_stay_empty(spark):
    rows = [(1, "x", None, "b"), (2, "y", None, None), (3, "z", None, "b")]
    assignments = assign_shards(documents(spark, rows), 4, group=col("source"))
    assert_rows(
        assignments.select("doc_id", "shard", "slot"), [(2, 0, 0), (1, 1, 0), (3, 1, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(assign_shards(documents(spark, []), 3), [])


def test_sample_data_is_balanced_across_all_shards(spark, sample_dir):
    assignments = collect_rows(
        queries.shard_plan(spark, sample_dir).drop("law", "grown_shard")
    )
    shard_sizes = assert_optimal(
        assignments, fetch_rows(sample_dir, "SELECT doc_id, text FROM documents"), 24
    )
    (max_group_size,) = max(
        fetch_rows(
            sample_dir, "SELECT sum(strlen(text) + 8) FROM documents GROUP BY text"
        )
    )
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= max_group_size
    )
