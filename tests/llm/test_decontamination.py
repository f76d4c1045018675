"""Tests for detecting benchmark contamination and mapping matched spans back to the original text."""

import pytest

from storepulse.llm import queries
from storepulse.llm.decontamination import find_contamination
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, make_df

BENCHMARK_SCHEMA = "item_id bigint, question string, answer string"
# These benchmark items are synthetic.
BENCHMARK_ITEMS = [
    (10, "Which river flows through the old town?", "The Élan"),
    (9, "river flows through the hills", None),
    (9, "river flows through the hills", None),
    (None, "an item without any id", "?!"),
    (11, None, ""),
]
# Each case is (text, word count, matched passages, matching benchmark item IDs).
CASES = [
    (
        "😀 Q: WHICH  river,\nflows through... a town",
        8,
        ["WHICH  river,\nflows through"],
        ["10"],
    ),
    (
        "so river flows through the hills; the_Élan!",
        8,
        ["river flows through the hills; the_Élan"],
        ["10", "9"],
    ),
    ("the Élan é the Élan, the élan, the Élans", 9, ["the Élan", "the Élan"], ["10"]),
    ("river flows through, sandwich river flows through", 7, [], []),
    ("an item without any", 4, ["an item without any"], []),
    (
        "filler " * 200_000 + "through the old town",
        200_004,
        ["through the old town"],
        ["10"],
    ),
    ("?!", 0, [], []),
    ("", 0, [], []),
    (None, 0, [], []),
]


@pytest.mark.parametrize("automaton_text_bytes", [1000, 30])
def test_matching_ignores_case_and_punctuation_with_one_or_more_automata(
    spark, automaton_text_bytes
):
    cases = dict(zip([None, *range(len(CASES))], CASES))
    docs = documents(spark, [(doc_id, case[0]) for doc_id, case in cases.items()] * 2)
    benchmark = with_conflicting_columns(
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    results = find_contamination(
        docs, benchmark, ["question", "answer"], 4, automaton_text_bytes
    ).collect()
    assert len(results) == 2 * len(cases)
    for row in results:
        text, *expected = cases[row.doc_id]
        assert [
            row.n_words,
            [text[span.start : span.end] for span in row.spans],
            row.item_ids,
        ] == expected
    assert sum(row.n_hit for row in results) == 2 * (4 + 7 + 4 + 4 + 4)


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        documents(spark, [(1, "some text")]),
        make_df(spark, "item_id bigint, text string", []),
    )
    assert_rows(result.select("doc_id", "n_words", "n_hit"), [(1, 2, 0)])


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    overlap = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(overlap, queries.BENCHMARK_OVERLAP_SQL, sample_dir)
    assert overlap.filter("contaminated").count() > 0
