"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018), which finds the most likely segmentation."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8

from storepulse.llm.double_array import NO_VALUE, TERMINATOR, DoubleArrayTrie
from storepulse.llm.texts import (
    CHUNK_BYTES,
    Texts,
    map_texts,
    lengths_to_offsets,
    split_batch,
    take_slices,
)

SPACE = ord(" ")
# SentencePiece's symbol for a space, and its decoded form of an unknown piece.
WHITESPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
# Score penalty for byte-fallback pieces, relative to the least likely piece.
BYTE_PENALTY = 10.0


def _log_scores(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert a BPE model's integer ranks to log probabilities using Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return np.log(weights / weights.sum())


class UnigramTokenizer:
    """A tokenizer for SentencePiece models with byte fallback. Only the model's vocabulary and scores are read.

    Text is not normalised, so decoding is lossless. Each text is prefixed with a space, which represents the whitespace
    marker. A literal marker in the input is encoded with byte fallback, like any other out-of-vocabulary text.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        vocab_ids = range(model.vocab_size())
        byte_ids = {
            bytes([int(model.id_to_piece(i)[1:-1], 16)]): i
            for i in vocab_ids
            if model.is_byte(i)
        }
        if len(byte_ids) != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in vocab_ids
            if not any(is_special(i) for is_special in special_checks)
        ]
        piece_ids = {
            model.id_to_piece(i).replace(WHITESPACE_MARKER, " ").encode(): i
            for i in normal_ids
        }

        surfaces = [
            UNKNOWN_SURFACE.encode() if model.is_unknown(i) else b"" for i in vocab_ids
        ]
        for surface, i in [*byte_ids.items(), *piece_ids.items()]:
            surfaces[i] = surface
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown = model.unk_id()
        scores = _log_scores(np.array([model.get_score(i) for i in normal_ids]))
        # Arrays indexed by id have an extra sentinel entry for terminator positions.
        self.scores = np.full(len(surfaces) + 1, scores.min() - BYTE_PENALTY)
        self.scores[normal_ids] = scores
        self._lengths = np.array([*map(len, surfaces), 1], np.int32)

        vocab = byte_ids | piece_ids
        self._trie = DoubleArrayTrie(vocab)
        self._spans_words = any(b" " in piece.lstrip(b" ") for piece in vocab)
        # List each piece's in-vocabulary prefixes, longest first and padded with the shortest.
        prefix_ids = [
            [vocab[s[:n]] for n in range(len(s), 0, -1) if s[:n] in vocab] or [NO_VALUE]
            for s in surfaces
        ]
        prefix_ids.append([NO_VALUE])
        self._choices = np.array(list(map(len, prefix_ids)), np.uint8)
        max_prefixes = int(self._choices.max())
        self._prefixes = np.array(
            [ids + ids[-1:] * (max_prefixes - len(ids)) for ids in prefix_ids], np.int32
        )

    def _viterbi(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the best segmentation of each word as piece ids and offsets. Ties favour the longer leading piece.

        The lattice splits into independent segments at positions that no piece spans. All segments are solved together
        in a vectorised backward pass, one byte per step.
        """
        longest_ids = self._trie.longest_matches(
            np.insert(words.data.astype(np.int32), words.offsets[1:], TERMINATOR)
        )
        positions = np.arange(len(longest_ids) + 1)
        is_boundary = (
            np.append(
                0, np.maximum.accumulate(positions[:-1] + self._lengths[longest_ids])
            )
            == positions
        )
        boundaries = np.flatnonzero(is_boundary)
        longest_first = np.argsort(-np.diff(boundaries))
        ends = boundaries[1:][longest_first]
        neg_lengths = -np.diff(boundaries)[longest_first]

        best_scores = np.zeros(len(positions))
        best_ids = longest_ids.copy()
        for step, num_active in enumerate(
            np.searchsorted(neg_lengths, np.arange(0, neg_lengths[0], -1)), 1
        ):
            pos = ends[:num_active] - step
            candidates = self._prefixes[
                longest_ids[pos], : self._choices[longest_ids[pos]].max()
            ]
            path_scores = self.scores.take(candidates) + best_scores.take(
                pos[:, None] + self._lengths.take(candidates)
            )
            best_index = positions[:num_active], path_scores.argmax(axis=1)
            best_ids[pos], best_scores[pos] = candidates[best_index], np.where(
                is_boundary[pos], 0, path_scores[best_index]
            )

        on_path = np.zeros(len(longest_ids), bool)
        pos = boundaries[:-1]
        while len(pos):
            on_path[pos] = True
            pos = pos + self._lengths[best_ids[pos]]
            pos = pos[~is_boundary[pos]]
        path = best_ids[on_path]
        terminators = np.flatnonzero(path == NO_VALUE)
        return path[path != NO_VALUE], np.append(
            0, terminators - np.arange(len(terminators))
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and their offsets. Each distinct word is segmented once."""
        lengths = np.diff(texts.offsets)
        if not lengths.any():
            return np.zeros(0, np.int32), texts.offsets
        is_nonempty = lengths > 0
        prefixed = Texts(
            np.insert(texts.data, texts.offsets[:-1][is_nonempty], SPACE),
            lengths_to_offsets(lengths + is_nonempty),
        )
        is_space = prefixed.data == SPACE
        words = prefixed.cut(is_space[1:] & ~is_space[:-1] & (not self._spans_words))
        dict_encoded = (
            Texts(prefixed.data, np.append(0, words.ends))
            .to_arrow()
            .dictionary_encode()
        )
        ids, offsets = take_slices(
            *self._viterbi(Texts.of(dict_encoded.dictionary)),
            dict_encoded.indices.to_numpy(),
        )
        return ids, offsets[words.offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """Invert :meth:`encode`. Control pieces are skipped, and out-of-vocabulary ids decode as the unknown piece."""
        pieces = Texts.of(
            self._surfaces.take(
                np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
            )
        )
        starts = pieces.offsets[offsets[:-1]]
        lengths = np.diff(pieces.offsets[offsets])
        has_space_prefix = (lengths > 0) & (
            np.append(pieces.data, np.uint8(0))[starts] == SPACE
        )
        return Texts(
            np.delete(pieces.data, starts[has_space_prefix]),
            lengths_to_offsets(lengths - has_space_prefix),
        )


def encode_texts(
    docs: DataFrame, tokenizer: UnigramTokenizer, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``carry`` columns, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding is lossless).

    Null text is treated as empty and has no tokens. Long texts are not truncated, and duplicate rows are preserved.
    """

    def encode_chunk(texts: Texts) -> list:
        ids, offsets = tokenizer.encode(texts)
        round_trip = pc.equal(
            tokenizer.decode(ids, offsets).to_arrow(), texts.to_arrow()
        )
        return [pa.ListArray.from_arrays(offsets, ids), np.diff(offsets), round_trip]

    return map_texts(
        docs,
        encode_chunk,
        "token_ids array<int>, n_tokens long, round_trip boolean",
        carry,
    )


def decode_tokens(
    encoded: DataFrame, tokenizer: UnigramTokenizer, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` into ``text``, passing through the ``carry`` columns.

    A null array is treated as empty and a null id as unknown. Invalid UTF-8 becomes the Unicode replacement character.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count_tokens(rows: pa.RecordBatch) -> np.ndarray:
            return pc.list_value_length(rows["token_ids"]).fill_null(0).to_numpy()

        for batch in batches:
            for chunk in split_batch(batch, count_tokens(batch), CHUNK_BYTES):
                ids = chunk["token_ids"].flatten().fill_null(NO_VALUE).to_numpy()
                texts = (
                    tokenizer.decode(ids, lengths_to_offsets(count_tokens(chunk)))
                    .to_arrow()
                    .cast(pa.binary())
                )
                yield chunk.select(list(carry)).append_column("text", texts)

    schema = encoded.select(*carry, lit(None).cast("binary").alias("text")).schema
    decoded = encoded.select(*carry, "token_ids").mapInArrow(decode_batches, schema)
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))
