"""Tests for text statistics against a pure Python reference, and for robust estimation with injected outliers."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm import queries
from storepulse.llm.covariance import RobustCovariance, chi_square_quantile
from storepulse.llm.quality_rules import evaluate_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words
from tests.support import assert_rows, fetch_rows, collect_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_chi_square_quantiles_approximate_reference_values():
    assert [chi_square_quantile(0.975, dof) for dof in (2, 6)] == pytest.approx(
        [7.378, 14.449], rel=0.01
    )


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    # These outliers cannot be detected from either coordinate alone.
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 2000),
            rng.normal([2, -2], 0.4, (1000, 2)),
        ]
    )
    x, y = np.vstack([points, points * 3 + 10]).T
    df = spark.createDataFrame(
        pa.table({"cohort": np.repeat([0, 1], 3000), "x": x, "y": y})
    )
    estimates = (
        RobustCovariance({"x": 0.001, "y": 0.001})
        .fit(df)
        .rows.orderBy("cohort")
        .collect()
    )
    for estimate, centre, scale in zip(estimates, (0, 10), (1, 3), strict=True):
        whitening = np.array(
            [
                [estimate.whitening_0_0, 0],
                [estimate.whitening_0_1, estimate.whitening_1_1],
            ]
        )
        assert (estimate.centre_0, estimate.centre_1) == pytest.approx(
            (centre, centre), abs=0.1 * scale
        )
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance * scale**2, rel=0.2
        )


def test_evaluates_quality_per_cohort_and_handles_edge_cases(spark):
    rng = random.Random(5)

    def make_prose(length=200):
        return " ".join(generate_words(rng, length))

    def make_table():
        return " | ".join(generate_words(rng, 200))

    valid = [(make_prose(), "xx", "news") for _ in range(60)] + [
        (make_table(), "xx", "tables") for _ in range(60)
    ]
    valid += [
        (make_prose(40_000), "xx", "news"),
        (make_prose(), None, None),
        (make_prose(10), "xx", "news"),
    ]
    duplicates = [(make_table(), "xx", "news")] * 200
    repetitive = ["a b c d e f\na b c d e f\n \n \na b c d e f\r", "la " * 30]
    rejected = duplicates + [
        (text, "xx", "news")
        for text in (make_prose().upper(), make_prose(9), *repetitive, *EDGE_CASE_TEXTS)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            valid + [(make_prose(), "yy", "a") for _ in range(60)] + rejected
        )
    ]
    rows += [rows[0], (None, *valid[0])]
    result = evaluate_quality(documents(spark, rows))
    assert_rows(
        result.select(BASE_COLUMNS), [base_statistics(*row[:2]) for row in rows]
    )
    assert_rows(
        result.filter("kept").select("doc_id"),
        [(doc_id,) for doc_id in (*range(len(valid) + 60), 0, None)],
    )


def test_rejects_text_of_mostly_duplicate_short_lines_regardless_of_spacing(spark):
    rng = random.Random(7)

    def make_page(n_menu_lines: int, separator: str) -> str:
        # Build a synthetic 40-line page with one-word menu lines interleaved with prose.
        blocks = [[" ".join(generate_words(rng, 25))] for _ in range(40 - n_menu_lines)]
        for index in range(n_menu_lines):
            blocks[index % len(blocks)].append("menu")
        return separator.join(line for block in blocks for line in block)

    cases = [
        (n_menu_lines, separator)
        for n_menu_lines in (*[0] * 30, 5, 13, 22, 28)
        for separator in ("\n", "\n\n")
    ]
    result = evaluate_quality(
        documents(
            spark, [(doc_id, make_page(*case)) for doc_id, case in enumerate(cases)]
        )
    )
    assert_rows(
        result.select("doc_id", "kept"),
        [(doc_id, n_menu_lines < 20) for doc_id, (n_menu_lines, _) in enumerate(cases)],
    )
    assert not result.filter("base_failed").count()


def test_drops_low_quality_and_keeps_high_quality_sample_documents(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    texts = fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    assert_rows(result.select(BASE_COLUMNS), [base_statistics(*row) for row in texts])
    kept_by_id = dict(
        collect_rows(result.filter("NOT base_failed").select("doc_id", "kept"))
    )
    labels = fetch_rows(sample_dir, "SELECT doc_id, quality FROM labels")
    confusion = Counter(
        (quality, kept_by_id[doc_id])
        for doc_id, quality in labels
        if doc_id in kept_by_id
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.15 * confusion[0, False]
    )
