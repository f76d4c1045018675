"""Corpus pipeline: filter raw documents by rules and a classifier, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. Filter stages preserve all input columns, regardless of name. They
drop rows with a null ``doc_id``, and drop all rows that share a ``doc_id`` if any of them is rejected. See each
operator for its handling of null, empty and long texts. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm.decontamination import find_contamination
from storepulse.llm.frames import exclude_documents
from storepulse.llm.near_duplicates import drop_near_duplicates
from storepulse.llm.quality_classifier import QualityClassifier
from storepulse.llm.quality_rules import evaluate_quality
from storepulse.llm.queries import piece_tokenizer, read_table
from storepulse.llm.unigram import encode_texts
from storepulse.storage.scratch import save, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return exclude_documents(docs, evaluate_quality(docs).filter("NOT kept"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents the classifier rejects. It trains on the raw corpus, which still has the negative examples."""
    classifier = QualityClassifier.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return exclude_documents(docs, classifier.score(docs).filter("predicted = 0"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and an 80% similarity threshold."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "n_hit > 0"
        ),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents. Returns ``doc_id``, ``lang``, ``source``, ``token_ids``, ``n_tokens`` and ``round_trip``."""
    return encode_texts(docs, piece_tokenizer(), carry=["doc_id", "lang", "source"])


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for name, stage in STAGES:
        with scratch_scope() as temp_dirs:
            result = save(stage(spark, docs, sf_dir), name)
            temp_dirs.remove(result.folder)
        if previous:
            previous.release()
        docs, previous = result.rows, result
    return docs
