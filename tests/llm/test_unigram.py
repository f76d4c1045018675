"""Tests for unigram encoding against brute force and SentencePiece, and for lossless round trips."""

import math
import os
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.double_array import NO_VALUE, TERMINATOR, DoubleArrayTrie
from storepulse.llm.texts import Texts
from storepulse.llm.unigram import UnigramTokenizer, decode_tokens, encode_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows, fetch_rows

deterministic_settings = settings(deadline=None, derandomize=True)


@cache
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.SENTENCEPIECE_MODEL_FILE)
    )


def encode(tokenizer: UnigramTokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(Texts.of(pa.array(texts)))
    assert [text.decode() for text in tokenizer.decode(ids, offsets)] == texts
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@deterministic_settings
@given(
    st.sets(st.text("ab\x00ÿ", min_size=1, max_size=4), min_size=1), st.text("abc\x00ÿ")
)
def test_trie_finds_longest_match_at_every_position(keys, text):
    entries = {key.encode("latin-1"): value for value, key in enumerate(keys)}
    data = text.encode("latin-1")
    longest = (
        max((key for key in entries if data.startswith(key, pos)), default=None)
        for pos in range(len(data) + 1)
    )
    matches = DoubleArrayTrie(entries).longest_matches(np.array([*data, TERMINATOR]))
    assert matches.tolist() == [entries.get(key, NO_VALUE) for key in longest]


@deterministic_settings
@given(
    st.lists(st.text("the in  Zé\n漢\U0001fa90▁", max_size=30), min_size=1, max_size=4)
)
def test_encoding_selects_highest_scoring_segmentation(texts):
    tokenizer = queries.piece_tokenizer()
    processor = library()

    def compute_best_score(text: str) -> float:
        best = [0.0]
        for end in range(1, len(text) + 1):
            candidates = [
                (start, processor.piece_to_id(text[start:end].replace(" ", "▁")))
                for start in range(end)
            ]
            scores = [
                best[start] + tokenizer.scores[i]
                for start, i in candidates
                if i and "▁" not in text[start:end]
            ]
            byte_fallback = (
                best[-1]
                + len(text[end - 1].encode())
                * tokenizer.scores[processor.piece_to_id("<0x00>")]
            )
            best.append(max([byte_fallback, *scores]))
        return best[-1]

    for text, ids in zip(texts, encode(tokenizer, texts)):
        assert tokenizer.scores[ids].sum() == pytest.approx(
            compute_best_score(text and f" {text}")
        )


def test_segmentation_scores_match_sentencepiece_given_same_piece_scores(
    tmp_path, sample_dir
):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(library().serialized_model_proto())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, queries.piece_tokenizer().scores):
        piece.score = score
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    texts = [text for (text,) in fetch_rows(sample_dir, "SELECT text FROM documents")]
    tokenizer = UnigramTokenizer(str(path))
    actual = encode(tokenizer, texts)
    reference = sentencepiece.SentencePieceProcessor(str(path)).encode(texts)
    # SentencePiece sums scores in single precision, so it occasionally picks a slightly worse segmentation.
    score_diffs = [
        math.fsum(tokenizer.scores[a]) - math.fsum(tokenizer.scores[b])
        for a, b in zip(actual, reference)
    ]
    assert min(score_diffs) > -1e-9 and max(score_diffs) < 0.1


def test_edge_case_and_long_texts_round_trip(spark):
    tokenizer = queries.piece_tokenizer()
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "<s> <0x41> </s>", " " * 999, "long text " * 300_000]
        ),
        (None, "a"),
        (None, "a"),
    ]
    encoded = encode_texts(documents(spark, rows), tokenizer)
    assert_rows(
        decode_tokens(encoded.filter("round_trip"), tokenizer),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_rows(
        decode_tokens(encode_texts(documents(spark, []), tokenizer), tokenizer), []
    )


def test_decodes_null_special_and_invalid_token_ids(spark):
    word_id, lead_byte_id = (
        library().piece_to_id(piece) for piece in ("▁the", "<0xC3>")
    )
    rows = [
        (1, None),
        (2, [library().bos_id(), word_id, library().eos_id()]),
        (3, [word_id, lead_byte_id]),
    ]
    encoded = spark.createDataFrame(
        [*rows, (4, [word_id, None, 10**6])], "doc_id long, token_ids array<int>"
    )
    expected = [(1, ""), (2, "the"), (3, "the\ufffd"), (4, "the ⁇  ⁇ ")]
    assert_rows(decode_tokens(encoded, queries.piece_tokenizer()), expected)


def test_all_sample_documents_round_trip(spark, sample_dir):
    decoded = decode_tokens(
        queries.encoded_documents(spark, sample_dir).filter("round_trip"),
        queries.piece_tokenizer(),
    )
    assert_rows(decoded, fetch_rows(sample_dir, "SELECT doc_id, text FROM documents"))
