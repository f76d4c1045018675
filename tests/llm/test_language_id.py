"""Tests for compression-based language identification."""

import random

import pytest

from storepulse.llm import language_id, queries
from storepulse.llm.language_id import identify_languages, train_dictionaries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_rows, fetch_rows, collect_rows

SYLLABLES = {"soft": "la li lu ma mi mo na ne", "hard": "krz tsch brk grz pft dzh"}


def generate_text(rng: random.Random, language: str, length: int) -> str:
    return " ".join(generate_words(rng, length, SYLLABLES[language]))


def test_identifies_languages_and_marks_texts_without_letters_undetermined(spark):
    rng = random.Random(1)
    labelled = [
        (generate_text(rng, language, 80), language)
        for language in SYLLABLES
        for _ in range(200)
    ]
    labelled += [labelled[0]] * 100 + [
        ("no language", None),
        (None, "mute"),
        ("123", "digits"),
    ]
    training_docs = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(labelled)]
    )
    dictionaries = train_dictionaries(
        training_docs, dictionary_bytes=4000, sample_size=20
    )
    assert {language: len(content) for language, content in dictionaries.items()} == {
        "soft": 4000,
        "hard": 4000,
    }

    # The long text starts in a different language, so its prefix alone would misclassify it.
    long_text = (
        f"{generate_text(rng, 'soft', 2000)} {generate_text(rng, 'hard', 50_000)}"
    )
    uppercase = generate_text(rng, "soft", 30).upper().replace(" ", "!! ")
    cases = [
        (1, generate_text(rng, "soft", 20), "soft"),
        (None, long_text, "hard"),
        (2, uppercase, "soft"),
        (2, uppercase, "soft"),
    ]
    cases += [(3, text, "und") for text in (None, "", " \n", "12 34 !?", "😀")]
    predictions = identify_languages(
        documents(spark, [case[:2] for case in cases]), dictionaries
    )
    assert_rows(predictions.select("doc_id", "lang"), [case[::2] for case in cases])
    edge_cases = identify_languages(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), dictionaries
    ).collect()
    assert len(edge_cases) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 and 0 <= row.margin <= 1 for row in edge_cases
    )


def test_tie_predicts_first_language_and_is_marked_undetermined(spark):
    predictions = identify_languages(
        documents(spark, [(1, "la li lu")]), dict.fromkeys("ba", b"la li lu ma mi mo")
    )
    assert_rows(predictions, [(1, "a", 0.5, 0.0, "und")])


def test_handles_empty_inputs_and_single_dictionary(spark):
    dictionaries = train_dictionaries(documents(spark, []))
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), dictionaries),
        [(1, "und", 0.0, 0.0, "und")],
    )
    assert_rows(identify_languages(documents(spark, []), {"a": b"a"}), [])
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), {"a": b"a"}),
        [(1, "a", 1.0, 1.0, "a")],
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1 languages"):
        train_dictionaries(documents(spark, [(1, "one", "a"), (2, "two", "b")]))


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    true_languages = dict(fetch_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = collect_rows(
        queries.predicted_languages(spark, sample_dir).select(
            "doc_id", "held_out", "lang_pred"
        )
    )
    correct = [
        true_languages[doc_id] == language
        for doc_id, held_out, language in rows
        if held_out
    ]
    assert len(rows) == len(true_languages) and sum(correct) >= 0.97 * len(correct) > 0
