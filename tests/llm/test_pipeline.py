"""End-to-end tests for the corpus pipeline using known bad documents. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from storepulse.llm import queries
from storepulse.llm.unigram import decode_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support import make_arrow_table, assert_rows, collect_rows


def write_tables(
    spark,
    data_dir: Path,
    docs: list[tuple],
    labels: list[tuple],
    benchmark: list[tuple],
) -> str:
    documents(spark, docs).write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", benchmark),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    question = generate_words(rng, 14)
    clean = {
        doc_id: generate_words(rng, 20_000 if doc_id == 5 else 200)
        for doc_id in range(80)
    }
    expected_drops = {
        "quality_rules": {
            100: [f"{word}$$$" for word in generate_words(rng, 200)],
            101: ["buy", "now"] * 100,
        },
        "quality_classifier": {
            doc_id: generate_words(rng, 200, "xu zy qo wu fy gu hy jo")
            for doc_id in range(200, 240)
        },
        "near_duplicates": {300: clean[1], 301: replace_random_words(rng, clean[2], 2)},
        "decontamination": {
            400: generate_words(rng, 90) + question[2:12] + generate_words(rng, 90)
        },
    }
    texts = {
        doc_id: " ".join(words)
        for group in (clean, *expected_drops.values())
        for doc_id, words in group.items()
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 110))
    docs = [
        (doc_id, text, "xx" if doc_id % 9 else None, None)
        for doc_id, text in (texts | edge_cases).items()
    ]
    docs += [docs[3], (None, texts[4], "xx", "web")]
    labels = [(doc_id, 1) for doc_id in range(60)] + [
        (doc_id, 0) for doc_id in range(200, 235)
    ]
    data_dir = write_tables(spark, tmp_path, docs, labels, [(1, " ".join(question))])
    inputs = []

    def with_input_capture(stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == documents(spark, []).columns
            inputs.append({doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))})
            return stage(spark, docs, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, data_dir)
    expected_drops["quality_rules"] |= edge_cases | {None: None}
    assert [before - after for before, after in zip(inputs, inputs[1:])] == [
        set(group) for group in expected_drops.values()
    ]
    assert_rows(
        decode_tokens(encoded, queries.piece_tokenizer()),
        [(doc_id, texts[doc_id]) for doc_id in clean],
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert_rows(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).select(
            "doc_id"
        ),
        [],
    )
