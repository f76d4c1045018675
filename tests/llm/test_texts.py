"""Cutting and hashing texts inside a task."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm.texts import Texts, iter_text_chunks
from tests.llm.corpus import split_words

edge_case_texts = st.lists(
    st.text("aAb é\x00\n\t\u00a0😀", max_size=90), min_size=1, max_size=6
)


@settings(deadline=None, derandomize=True)
@given(edge_case_texts)
def test_words_get_equal_hashes_exactly_if_they_are_equal(texts):
    tokens = Texts.of(pa.array(["before", *texts])[1:]).lower().split()
    assert tokens.counts().tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    hashes = tokens.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_every_byte_of_a_word_counts_for_its_hash():
    words = [
        "x" * before + "y" + "x" * after for before in range(45) for after in range(45)
    ]
    assert len(np.unique(Texts.of(pa.array(words)).split().hashes())) == len(words)


def test_chunks_are_bounded_but_never_divide_a_text():
    texts = [b"a" * size for size in (4, 4, 4, 30, 0, 4)]
    batches = [
        pa.record_batch({"text": pa.array(part, pa.binary())}) for part in (texts, [])
    ]
    assert [list(chunk) for _, chunk in iter_text_chunks(batches, limit=8)] == [
        texts[:2],
        texts[2:4],
        texts[4:],
    ]
