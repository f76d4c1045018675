"""A document quality classifier that feeds pooled random-indexing word vectors to a small calibrated network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from storepulse.llm.network import Network
from storepulse.llm.random_indexing import WordVectors, train_word_vectors
from storepulse.llm.texts import WHITESPACE, Texts, map_texts
from storepulse.storage.scratch import save


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by hash, returning ``doc_id``, ``quality`` and ``draw``."""
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    per_doc = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    usable = save(
        per_doc.filter("quality = highest").join(
            docs.select("doc_id").distinct(), "doc_id", "semi"
        ),
        "labels",
    )
    hashed = usable.rows.select(
        "doc_id",
        "quality",
        (pmod(xxhash64("doc_id"), lit(2**52)) / 2**52).alias("draw"),
    )
    # Downsample before the top-k so that each task does not return a full sample of its own.
    return (
        hashed.filter(col("draw") * usable.count < 2 * max_examples)
        .orderBy("draw")
        .limit(max_examples)
    )


def _train_network(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, max_examples: int
) -> Network:
    def extract_features(texts: Texts) -> list[pa.Array]:
        offsets = np.arange(len(texts) + 1) * vectors.pooled_size
        return [pa.ListArray.from_arrays(offsets, vectors.pool(texts).ravel())]

    sample = docs.select("doc_id", "text").join(
        broadcast(_sample_labelled_documents(docs, labels, max_examples)), "doc_id"
    )
    pooled = map_texts(
        sample, extract_features, "features array<float>", ["draw", "quality"]
    )
    examples = (
        pooled.groupBy("draw", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, vectors.pooled_size)
    )
    return Network.fit(features.astype(float), examples["quality"].to_numpy())


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each text independently. The model size is fixed at about 8 MB, regardless of the training data."""

    vectors: WordVectors
    network: Network

    @staticmethod
    def train(
        docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "QualityClassifier":
        """Train word vectors on all ``docs`` and the network on at most ``max_examples`` labelled documents.

        ``labels`` has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad). Invalid, null or conflicting labels
        and labels for unknown documents are ignored. Duplicate documents or labels count as one example. If there are
        no examples, every non-blank text scores 0.5.
        """
        vectors = train_word_vectors(docs)
        network = _train_network(docs, labels, vectors, max_examples)
        # Both allocators would otherwise retain the memory used for the sums and examples, many times the model size.
        for allocator in (pa.default_memory_pool(), pa.system_memory_pool()):
            allocator.release_unused()
        return QualityClassifier(vectors, network)

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of good quality) and ``predicted`` for each row.

        ``predicted`` is 1 if ``score >= threshold``. Long texts are not truncated, and null or blank texts score 0.
        Duplicate rows are each scored, and ids are passed through unchanged.
        """
        vectors, network = self.vectors, self.network

        def score_batch(texts: Texts) -> list[np.ndarray]:
            has_words = texts.count(WHITESPACE) < np.diff(texts.offsets)
            return [network.probabilities(vectors.pool(texts)) * has_words]

        scored = map_texts(docs, score_batch, "score double")
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
