"""Entry points that run each operator as ``query(spark, data_dir)`` on a directory of ``<table name>.parquet`` files.

Each ``*_SQL`` constant is a DuckDB reference implementation of the corresponding query. The tests compare the two.
"""

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from storepulse.llm.decontamination import find_contamination
from storepulse.llm.katz import KatzModel
from storepulse.llm.language_id import identify_languages, train_dictionaries
from storepulse.llm.near_duplicates import find_near_duplicates
from storepulse.llm.quality_classifier import QualityClassifier
from storepulse.llm.quality_rules import evaluate_quality
from storepulse.llm.quotations import build_chats, link_quotations
from storepulse.llm.sharding import assign_shards
from storepulse.llm.unigram import UnigramTokenizer, encode_texts
from storepulse.llm.url_filters import ALLOW, BLOCK, Rule, filter_urls

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@cache
def piece_tokenizer(folder: str | None = None) -> UnigramTokenizer:
    """Load the tokenizer from ``SENTENCEPIECE_MODEL_FILE`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return UnigramTokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
    )


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    """Return whether a document is in the fold held out from training."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(held_out_fold)
        .alias("held_out")
    )


def _words_sql(pattern: str) -> str:
    lowercase_expr = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowercase_expr}, '{pattern}')"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates at 80% Jaccard similarity of four-word shingles, and flag the one to keep in each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, min_percent=80
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, {_words_sql(r"[^\x20\x09-\x0D]+")} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i : i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY a, b),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its language/source outlier check."""
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *base_cols, "kept", "distance"
    )


def linked_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chats by linking the messages in ``conversations`` through their quotations."""
    return build_chats(link_quotations(read_table(spark, data_dir, "conversations")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under Katz and add-one unigram models trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    model = KatzModel.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("long").alias("train_tokens"),
        col("add_one_score").alias("base_score"),
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 4 of 5 folds, and flag low-margin predictions as rejected."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    return identify_languages(docs, train_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out,
        col("nearest_lang").alias("lang_pred"),
        "score",
        "margin",
        (col("lang") != col("nearest_lang")).alias("rejected"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good, training on the labels from 3 of 4 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    classifier = QualityClassifier.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(docs, threshold=0.7).select(
        "doc_id", held_out, "score", "predicted"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the original text."""
    return encode_texts(read_table(spark, data_dir, "documents"), piece_tokenizer())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to the host link graph."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size. Identical texts go to the same shard.

    The balancing strategy (``law``) is ``bytes``. There is no guarantee when a shard is added, so ``grown_shard`` is null.
    """
    return assign_shards(
        read_table(spark, data_dir, "documents"), shards=24
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document covered by benchmark 10-grams, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


_PLAIN_WORDS_SQL = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_OVERLAP_SQL = f"""
WITH
texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS_SQL} AS w, least(len(w), 10) AS n FROM benchmark WHERE n > 0),
windows AS (SELECT item, unnest([w[i : i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS run FROM items),
runs AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([w[i : i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM texts, (SELECT DISTINCT n FROM items)
),
hits AS (SELECT doc_id, item, unnest(range(start, start + n)) AS word FROM runs JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
