"""SentencePiece encoding using the unigram model's Viterbi search (Kudo, 2018), and decoding.

Texts are split into chunks at positions that no piece can span, such as before a word's leading space. Each distinct
chunk in a batch is then segmented once. No shuffle is needed, and only the vocabulary is shipped to tasks.
"""

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rankloom.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    to_struct_array,
)
from rankloom.llm.double_array import DoubleArrayTrie
from rankloom.llm.texts import TEXT, concat_text_bytes, map_text_batches

WHITESPACE_MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
_FALLBACK_PENALTY = 10.0
_FALLBACK = -1
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def to_log_probs(scores: np.ndarray) -> np.ndarray:
    """Convert the scores of a vocabulary's normal pieces to log probabilities.

    Unigram scores are already log probabilities. BPE scores are integers that only rank pieces by frequency, so
    summing them would favor several common fragments over any whole word. They are replaced with the log
    probability of their rank under Zipf's law, with ties broken by input order.
    """
    if np.any(scores % 1):
        return scores
    weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return np.log(weights / weights.sum())


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with log scores.

    ``surfaces`` maps each id to its bytes, and ``byte_ids`` maps each byte to its id. The last entry of ``scores``
    is the fallback score. ``cuts`` flags the byte pairs that are never adjacent within a piece or character, and
    so are safe split points.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[tuple[str, float]]) -> "PieceModel":
        """Build a model from (piece, log score) pairs in id order.

        All 256 ``<0xNN>`` byte pieces are required. An empty piece marks an unused id.
        """
        surfaces, normal_pieces, byte_ids = [], {}, {}
        for piece_id, (piece, _) in enumerate(pieces):
            if byte_match := _BYTE_PIECE.fullmatch(piece):
                surfaces.append(bytes.fromhex(byte_match[1]))
                byte_ids[surfaces[-1]] = piece_id
            else:
                surfaces.append(piece.replace(WHITESPACE_MARKER, " ").encode())
                normal_pieces[surfaces[-1]] = piece_id
        normal_pieces.pop(b"", None)
        if len(byte_ids) != 256:
            raise ValueError("byte fallback needs a piece for each of the 256 bytes")
        scores = np.array([score for _, score in pieces], float)
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for byte_pair in {
            byte_pair for surface in normal_pieces for byte_pair in pairwise(surface)
        }:
            can_split[byte_pair] = False
        return cls(
            DoubleArrayTrie.of(normal_pieces),
            np.append(
                scores,
                scores[list(normal_pieces.values())].min(initial=0) - _FALLBACK_PENALTY,
            ),
            pa.array(surfaces, pa.binary()),
            np.array([piece_id for _, piece_id in sorted(byte_ids.items())], np.int32),
            can_split,
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file, by default the one in ``TOKENIZER_DIR``.

        Supports both unigram and BPE models; see ``to_log_probs``. The model's normalization rules are not applied.
        """
        processor = SentencePieceProcessor(
            model_file=path
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )

        def get_piece(piece_id: int) -> str:
            is_reserved = (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            )
            return "" if is_reserved else processor.id_to_piece(piece_id)

        ids = range(processor.vocab_size())
        pieces = list(map(get_piece, ids))
        scores = np.array(list(map(processor.get_score, ids)))
        normal_ids = [
            piece_id
            for piece_id in ids
            if pieces[piece_id] and not processor.is_byte(piece_id)
        ]
        scores[normal_ids] = to_log_probs(scores[normal_ids])
        # Sums of float32 scores are exact in float64, so ties do not depend on summation order.
        return cls.of(list(zip(pieces, scores.astype(np.float32), strict=True)))

    def encode(self, text: Column | str = TEXT) -> Column:
        """Encode text as the piece ids with the highest total log score, after prepending a whitespace marker.

        Out-of-vocabulary characters and literal markers in the text fall back to bytes, so encoding is lossless.
        Ties go to the segmentation with the longer last piece. Empty text returns an empty array, and null
        returns null.
        """
        return map_text_batches(text, self._encode, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text, converting whitespace markers to spaces and dropping the leading one.

        A null array returns null. Null, reserved and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """

        def decode_batch(batch: pa.Array) -> pa.Array:
            return self._decode(batch)

        return F.make_valid_utf8(
            F.arrow_udf(decode_batch, "binary")(ids).cast("string")
        )

    def encode_checked(self, text: Column | str = TEXT) -> Column:
        """Return a struct of ``token_ids`` from ``encode`` and ``round_trip``, true if they decode to the input."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            is_equal = pc.equal(self._decode(ids), texts.cast(pa.binary()))
            return to_struct_array(
                token_ids=ids,
                round_trip=pc.coalesce(
                    is_equal, pc.and_(ids.is_null(), texts.is_null())
                ),
            )

        return map_text_batches(
            text, encode_and_decode, "struct<token_ids:array<int>,round_trip:boolean>"
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        is_nonempty = pc.greater(pc.binary_length(texts), 0).fill_null(False)
        data, text_offsets = concat_text_bytes(texts.filter(is_nonempty))
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts.take(
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._segment(*get_binary_buffers(chunks.dictionary)).take(chunks.indices)
        id_offsets = ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return to_list_array(
            ids.values,
            id_offsets[lengths_to_offsets(is_nonempty.to_numpy(zero_copy_only=False))],
            texts.is_null(),
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of all piece matches in the chunks.

        Each character without a piece of its own gets a fallback edge.
        """
        char_starts = np.flatnonzero(data >> 6 != 2)
        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_starts] = np.append(char_starts, len(data))[1:]
        edges = list(
            self.trie.matches(
                data, char_starts, np.repeat(offsets[1:], np.diff(offsets))[char_starts]
            )
        )
        for starts, ends, _ in edges:
            char_ends[starts[char_ends[starts] == ends]] = 0
        oov_starts = np.flatnonzero(char_ends)
        edges.append(
            np.stack(
                [
                    oov_starts,
                    char_ends[oov_starts],
                    np.full(len(oov_starts), _FALLBACK),
                ],
                dtype=np.int32,
            )
        )
        return np.concatenate(edges, axis=1)

    def _segment(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each chunk's best ids using a Viterbi search vectorized across chunks, one byte per step."""
        edges = self._lattice(data, offsets)
        steps = concat_ranges(0, np.diff(offsets))[edges[0]]
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        edges = edges.take(order, axis=1)
        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for lo, hi in pairwise(find_run_offsets(steps[order])):
            starts, ends, piece_ids = edges[:, lo:hi]
            # A chunk starts where the previous one ends, so the first step must not read the score at that position.
            scores = self.scores[piece_ids] + (best_scores[starts] if lo else 0)
            improved = np.flatnonzero(scores > best_scores[ends])
            best_scores[ends[improved]], backpointers[ends[improved]] = (
                scores[improved],
                lo + improved,
            )

        visited = np.zeros(len(data) + 1, bool)
        visited[offsets], positions = True, offsets[1:]
        while len(positions):
            positions = edges[0, backpointers[positions]]
            positions = positions[~visited[positions]]
            visited[positions] = True
        starts, ends, piece_ids = edges.take(
            backpointers[np.flatnonzero(visited)[1:]], axis=1
        )

        counts = np.where(piece_ids == _FALLBACK, ends - starts, 1)
        piece_ids = np.repeat(piece_ids, counts)
        positions = concat_ranges(starts, counts)
        ids = np.where(
            piece_ids == _FALLBACK, self.byte_ids[data[positions]], piece_ids
        )
        return to_list_array(ids, np.searchsorted(positions, offsets))

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
        data, piece_offsets = get_binary_buffers(
            self.surfaces.take(valid_ids).fill_null(b"")
        )
        texts = to_binary_array(
            data,
            piece_offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
        return pc.if_else(id_lists.is_valid(), texts, None)
