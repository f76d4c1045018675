"""Compression-based language identification: a text compresses best with a dictionary built from its own language."""

import string
from collections.abc import Mapping

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from storepulse.llm.frames import join_side
from storepulse.llm.texts import Texts, map_texts
from storepulse.storage.scratch import save

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
IGNORED_BYTES = (string.digits + string.punctuation).encode()
MAX_LANGUAGES = 500
COMPRESSION_LEVEL = 5
# Compress in chunks of this size so that a long text does not act as its own dictionary.
PIECE_BYTES = 4096
# Softmax temperature: saving this many compressed bytes multiplies a language's odds by e.
BYTES_PER_LOGIT = 2.0


def _normalise_text(text: bytes) -> bytes:
    """Lowercase and strip ASCII digits and punctuation, so that all-caps text or markup does not dominate the score."""
    return text.translate(None, IGNORED_BYTES).decode(errors="ignore").lower().encode()


def train_dictionaries(
    labelled_docs: DataFrame,
    dictionary_bytes: int = 64 * 1024,
    sample_size: int = 256,
    passage_chars: int = 512,
) -> dict[str, bytes]:
    """Build a raw-content dictionary of at most ``dictionary_bytes`` for each ``lang``.

    Each dictionary contains passages from the middle of up to ``sample_size`` texts, sampled by hash from all texts in
    that language. Passages are deduplicated. Rows with a null language or no letters are ignored.
    """
    valid_docs = labelled_docs.select(
        "doc_id", col("lang").cast("string"), col("text").cast("string")
    ).filter(col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN))
    counts = save(valid_docs.groupBy("lang").count(), "languages")
    if counts.count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {counts.count} values, but at most {MAX_LANGUAGES} languages can be told apart"
        )
    sample_key = pmod(xxhash64("doc_id", "text"), lit(2**52)) / 2**52
    start = greatest(lit(1), ((length("text") - passage_chars) / 2).cast("int"))
    passages = (
        valid_docs.join(join_side(counts), "lang")
        # Downsample first so that each language's task ranks only about twice the sample size.
        .filter(sample_key * col("count") < 2 * sample_size)
        .groupBy(
            "lang",
            substring("text", start, passage_chars).cast("binary").alias("passage"),
        )
        .agg(F.min(sample_key).alias("draw"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "passage")),
        )
        .filter(col("place") <= sample_size)
    )
    sorted_passages = sort_array(collect_list(struct("place", "passage")))["passage"]
    content = aggregate(
        sorted_passages, lit(b""), lambda acc, passage: concat(acc, passage, lit(b"\n"))
    )
    dictionaries = passages.groupBy("lang").agg(substring(content, 1, dictionary_bytes))
    return {
        lang: _normalise_text(bytes(content))
        for lang, content in dictionaries.collect()
    }


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> list[int]:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(level=COMPRESSION_LEVEL)
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=zstd_dict
    ).compress
    return [
        sum(
            len(compress(text[start : start + PIECE_BYTES]))
            for start in range(0, len(text), PIECE_BYTES)
        )
        for text in texts
    ]


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return ``doc_id``, ``nearest_lang``, ``score``, ``margin`` and ``lang`` for each row, using only its full text.

    ``nearest_lang`` is the language whose dictionary gives the smallest compressed size, with ties broken by name.
    ``score`` is its softmax probability over the sizes. ``margin`` is its relative size reduction over the runner-up,
    or 1 if there is only one language. ``lang`` is ``nearest_lang``, or ``und`` if the margin is below ``min_margin``.

    Texts that are null or have no letters get ``und`` in both columns and a score and margin of 0, as do all texts if
    ``dictionaries`` is empty. Duplicate rows get identical results, and ids are passed through unchanged.
    """
    languages = sorted(dictionaries)

    def classify(texts: Texts) -> list[np.ndarray]:
        if not languages:
            return [
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            ]
        normalised = list(map(_normalise_text, texts))
        sizes = np.array(
            [
                _compressed_sizes(normalised, dictionaries[language])
                for language in languages
            ]
        )
        sorted_sizes = np.sort(sizes, axis=0)
        score = 1 / np.exp((sorted_sizes[0] - sorted_sizes) / BYTES_PER_LOGIT).sum(
            axis=0
        )
        margin = (
            1 - sorted_sizes[0] / np.maximum(sorted_sizes[1], 1)
            if len(languages) > 1
            else 1.0
        )
        has_text = sorted_sizes[0] > 0
        nearest_lang = np.where(
            has_text, np.array(languages)[sizes.argmin(axis=0)], UNDETERMINED
        )
        return [nearest_lang, score * has_text, margin * has_text]

    text = col("text").cast("string")
    cleaned = docs.select(
        "doc_id", when(text.rlike(LETTER_PATTERN), text).alias("text")
    )
    lang = when(col("margin") >= min_margin, col("nearest_lang")).otherwise(
        UNDETERMINED
    )
    return map_texts(
        cleaned, classify, "nearest_lang string, score double, margin double"
    ).withColumn("lang", lang)
