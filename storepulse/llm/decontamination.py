"""Detect benchmark contamination in training texts, using an Aho-Corasick automaton to scan each text in one pass."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from storepulse.llm.texts import Texts, map_texts, text_bytes
from storepulse.storage.scratch import save

# A word is a run of ASCII letters, ASCII digits or non-ASCII bytes.
WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
NORMALISATION_TABLE = bytes(
    byte if WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
# Each task's automaton uses about 500 bytes of memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 512 * 1024


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(NORMALISATION_TABLE).split()


def _join_padded(words: Sequence[bytes]) -> str:
    """Join words with spaces, decoding one character per byte. Both ends are padded so only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(
    items: Iterable[tuple[str | None, bytes]], window_words: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each window to its word count and the ids of the items containing it."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := _tokenize(text):
            for start in range(max(len(words) - window_words, 0) + 1):
                item_ids_by_window[
                    _join_padded(words[start : start + window_words])
                ].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        automaton.add_word(window, (window.count(" ") - 1, item_ids - {None}))
    automaton.make_automaton()
    return automaton


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton
) -> tuple[int, list[tuple], list[str]]:
    """Return a text's word count, its spans of matched words and the ids of the matching items."""
    words = _tokenize(text)
    normalised = _join_padded(words)
    matches = list(automaton.iter(normalised)) if len(automaton) else []
    if not matches:
        return len(words), [], []
    space_offsets = np.flatnonzero(
        np.frombuffer(normalised.encode("latin-1"), np.uint8) == ord(" ")
    )
    is_hit = np.zeros(len(words), bool)
    matched_ids = set()
    for end_word, (_, (length, item_ids)) in zip(
        np.searchsorted(space_offsets, [pos for pos, _ in matches]), matches
    ):
        is_hit[end_word - length : end_word] = True
        matched_ids |= item_ids
    byte_spans = [word.span() for word in WORD_PATTERN.finditer(text)]
    char_index = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) >> 6 != 0b10))
    runs = np.flatnonzero(np.diff(is_hit, prepend=False, append=False)).reshape(-1, 2)
    spans = [
        (
            first,
            end,
            char_index[byte_spans[first][0]],
            char_index[byte_spans[end - 1][1]],
        )
        for first, end in runs
    ]
    return len(words), spans, sorted(matched_ids)


def _scan_documents(
    docs: DataFrame,
    items: DataFrame,
    window_words: int,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    automaton = _build_automaton(
        ((item_id, bytes(text)) for item_id, text in items.collect()), window_words
    )

    def scan_batch(texts: Texts) -> list[list]:
        return list(map(list, zip(*(_scan_text(text, automaton) for text in texts))))

    return map_texts(
        docs,
        scan_batch,
        f"n_words long, spans {SPANS_TYPE}, item_ids array<string>",
        passthrough_cols,
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField(
            "end_word", greatest(last["end_word"], span["end_word"])
        )
        merged = merged.withField("end", greatest(last["end"], span["end"]))
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        return when(span["first_word"] <= last["end_word"], extended).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(SPANS_TYPE), merge_span)


def _scan_in_parts(
    docs: DataFrame, items: DataFrame, window_words: int, n_parts: int
) -> DataFrame:
    """Hash-partition ``items``, scan ``docs`` once per part and merge the results. Equivalent to a single scan."""
    keyed = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("row"))
    item_part = pmod(xxhash64("item_id", "text"), lit(n_parts))
    scans = [
        save(
            _scan_documents(
                keyed, items.filter(item_part == part), window_words, ["doc_id", "row"]
            ),
            "scan",
        ).rows
        for part in range(n_parts)
    ]
    hits = reduce(DataFrame.union, scans).filter(size("spans") > 0)
    merged = hits.groupBy("row").agg(
        *(flatten(collect_set(name)).alias(name) for name in ("spans", "item_ids"))
    )
    joined = (
        scans[0]
        .drop("spans", "item_ids")
        .join(save(merged, "hits").rows, "row", "left")
    )
    spans = _merge_spans(coalesce("spans", array()))
    item_ids = sort_array(array_distinct(coalesce("item_ids", array())))
    return joined.select(
        "doc_id", "n_words", spans.alias("spans"), item_ids.alias("item_ids")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find benchmark passages in each document.

    Returns ``doc_id``, ``n_words``, ``spans``, ``item_ids`` (sorted as strings) and ``n_hit`` for each input row.

    ``benchmark`` has an ``item_id`` and text ``fields``, such as a question and an answer. Each field is split into
    sliding windows of ``window_words`` words; a shorter field is a single window. Matching ignores ASCII case and word
    separators. A span is a maximal run of words covered by matching windows. It holds word indices and code point
    offsets into the original text, both zero-based and end-exclusive. ``n_hit`` is the number of words in all spans.

    The benchmark's size is checked before it is sent to the tasks. If it exceeds ``automaton_text_bytes``, it is split
    across several automata with one scan each, which gives the same result.

    Texts that are null or have no words never match, in either input. Long texts are not truncated. Items with a null
    id still match but are omitted from ``item_ids``. Duplicate items are listed once; duplicate documents are kept.
    """
    texts = explode(array(*map(text_bytes, fields))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).distinct()
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_bytes <= automaton_text_bytes:
        scanned = _scan_documents(docs, items, window_words, ["doc_id"])
    else:
        scanned = _scan_in_parts(
            docs, items, window_words, -(-total_bytes // automaton_text_bytes)
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return scanned.withColumn("n_hit", n_hit)
