"""Quality rules: two fixed thresholds, followed by robust outlier detection per language and source."""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    min_by,
    posexplode,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from storepulse.llm.covariance import RobustCovariance, chi_square_quantile
from storepulse.llm.frames import join_side
from storepulse.llm.texts import (
    WHITESPACE,
    Texts,
    Tokens,
    map_texts,
    mix64,
    window_hashes,
)
from storepulse.storage.scratch import save

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

# Lower bound on a cohort's standard deviation for each transformed statistic.
# In a cohort with no duplicate lines, a text passes if a third of its lines are duplicates and fails if half are.
STDDEV_FLOORS = {
    "word_length": 0.03,
    "symbols": 0.025,
    "capitals": 0.03,
    "marks": 0.04,
    "dup_lines": 0.12,
    "repeats": 0.15,
}


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count the words in each text that are covered by a word window occurring more than once in that text."""
    text_indices = words.owners()
    windows = window_hashes(words.hashes() ^ mix64(text_indices), REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(windows)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(windows[starts])]
    dup_indices = np.flatnonzero(np.diff(windows[starts]) == 0)
    is_repeated = np.zeros(len(text_indices), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[starts[dup_indices] + shift] = is_repeated[
            starts[dup_indices + 1] + shift
        ] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.offsets) - 1)


def _count(texts: Texts) -> list[np.ndarray]:
    words = texts.split()
    n_lines, n_dup_lines = (
        np.array(list(map(_count_lines, texts)), np.int64).reshape(-1, 2).T
    )
    return [
        words.counts(),
        np.diff(texts.offsets) - texts.count(WHITESPACE + UTF8_CONTINUATIONS),
        texts.count(SYMBOLS),
        n_dup_lines,
        _count_repeated_words(words),
        n_lines,
        texts.count(string.ascii_uppercase.encode()),
        texts.count(string.punctuation.encode()),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``text_hash`` and these counts for each full text, split on whitespace.

    - ``n_words``: words
    - ``word_chars``: code points in words
    - ``n_symbols``: characters in ``SYMBOLS``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in five-word windows that occur more than once
    - ``n_lines``: non-blank lines
    - ``n_capitals``: uppercase ASCII letters
    - ``n_marks``: ASCII punctuation characters
    """
    metadata_exprs = [
        "doc_id",
        "string(lang) AS lang",
        "string(source) AS source",
        "xxhash64(text) AS text_hash",
    ]
    docs = docs.selectExpr(*metadata_exprs, "text")
    return map_texts(
        docs,
        _count,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        docs.columns[:-1],
    )


def _transform_statistics() -> dict[str, Column]:
    """Return approximately normal features: the log of mean word length and the arcsine square root of each ratio."""

    def arcsine_sqrt(numerator: str, denominator: str) -> Column:
        return asin(sqrt(col(numerator) / greatest(denominator, lit(1))))

    return {
        "word_length": log((col("word_chars") + 1) / (col("n_words") + 1)),
        "symbols": arcsine_sqrt("n_symbols", "word_chars"),
        "capitals": arcsine_sqrt("n_capitals", "word_chars"),
        "marks": arcsine_sqrt("n_marks", "word_chars"),
        "dup_lines": arcsine_sqrt("n_dup_lines", "n_lines"),
        "repeats": arcsine_sqrt("n_repeat_words", "n_words"),
    }


def _cohort_keys() -> Column:
    """Return a row's cohort keys, from most to least specific: language and source, language, and the whole corpus."""
    levels = (to_json(array("lang", "source")), to_json(array("lang")), lit("[]"))
    return array(*map(xxhash64, levels))


def evaluate_quality(
    docs: DataFrame,
    alpha: float = 1e-5,
    min_cohort_size: int = 50,
    min_stable_words: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_statistics` counts, ``base_failed``, ``distance`` and ``kept`` for each row.

    A text fails the base rules, and has a null ``distance``, if it has fewer than 10 words or more than 20% of them are
    in repeated windows. This includes null and empty texts. All other texts contribute to the MCD estimate for their
    ``lang`` and ``source``, and are rejected if the p-value of their Mahalanobis distance under a normal model is below
    ``alpha``. Texts shorter than ``min_stable_words`` have noisier statistics, so their squared distance threshold is
    scaled up proportionally.

    Cohorts with fewer than ``min_cohort_size`` texts fall back to the language estimate, then to the corpus estimate. A
    null language or source is treated as a regular value. Duplicate rows and texts are all evaluated but count once in
    an estimate, so a heavily duplicated text cannot skew it. Ids are passed through, and long texts are not truncated.
    """
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    stats = save(text_statistics(docs), "statistics").rows
    stats = stats.withColumns({"base_failed": base_failed, **_transform_statistics()})
    deduped = (
        stats.filter("NOT base_failed")
        .select("lang", "source", "text_hash", *STDDEV_FLOORS)
        .distinct()
    )
    vectors = save(deduped.drop("text_hash"), "vectors").rows
    estimator = RobustCovariance(STDDEV_FLOORS)
    estimates = estimator.fit(
        vectors.select(explode(_cohort_keys()).alias("cohort"), *STDDEV_FLOORS)
    )

    cohort_mapping = (
        vectors.select(_cohort_keys().alias("cohorts"))
        .distinct()
        .select(
            col("cohorts")[0].alias("own"),
            posexplode("cohorts").alias("level", "cohort"),
        )
        .join(join_side(estimates), "cohort")
        .filter((col("members") >= min_cohort_size) | (col("level") == 2))
        .groupBy("own")
        .agg(min_by("cohort", "level").alias("cohort"))
    )
    baselines = save(cohort_mapping.join(join_side(estimates), "cohort"), "yardsticks")
    joined = stats.join(join_side(baselines), _cohort_keys()[0] == col("own"), "left")
    distance = when(~col("base_failed"), sqrt(estimator.squared_distance()))
    variance_scale = min_stable_words / least(
        greatest("n_words", lit(1)), lit(min_stable_words)
    )
    is_inlier = col("distance") <= sqrt(
        chi_square_quantile(1 - alpha, len(STDDEV_FLOORS)) * variance_scale
    )
    return joined.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", distance.alias("distance")
    ).withColumn("kept", coalesce(is_inlier, lit(False)))
