"""SentencePiece encoding and decoding, with a streaming Viterbi search as the encoder.

The search reads text one character at a time. Only boundaries within the maximum piece length of the
current position can still start a piece, so only their scores are kept. Once their back pointers all
converge on one boundary, later text cannot change the path up to it, and that path's ids are committed.

A unigram model scores a path by its pieces' log probabilities. A BPE model's scores only give the merge
order, but a path is the BPE encoding if and only if every adjacent pair of pieces re-encodes to the same
pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Such transitions score 0 and all
others are disallowed, so the same search produces exactly the ids of the ``sentencepiece`` library.
"""

import math
import sys
from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from rollwatch.llm.batches import with_computed_columns
from rollwatch.llm.memo import Memo
from rollwatch.llm.subwords import tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, placeholder text for unknown ids, and unknown-character penalty.
SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_FIXED_WIDTH = "utf-32-le"


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode each full ``text`` into ``ids``, and add ``round_trip``: whether decoding restores the text.

    The round trip fails if the model's normalisation alters the text, e.g. when it contains U+2581.
    Empty text produces no ids, and null text produces nulls. All rows and columns are preserved, but
    existing ``ids`` and ``round_trip`` columns are replaced. User-defined symbols get no special handling.
    """
    codec = PieceCodec(model)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = codec.encode(texts)
        return ids, pc.equal(pa.array(codec.decode(ids), texts.type), texts)

    return with_computed_columns(
        docs, col("text"), encode_batch, "ids array<int>, round_trip boolean"
    )


def decode_pieces(encoded_df: DataFrame, model: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing it if it exists.

    A null array produces null text. Control ids are skipped, null or out-of-vocabulary ids decode as
    unknown, and invalid UTF-8 bytes become U+FFFD.
    """
    codec = PieceCodec(model)
    return with_computed_columns(
        encoded_df, col("ids"), lambda ids: [codec.decode(ids)], "text string"
    )


class Viterbi:
    """Find the best segmentation of text into ``pieces``, given transition scores ``step(previous, piece) <= 0``.

    An out-of-vocabulary character becomes its own piece. Ties go to the path with the longer last piece.
    """

    def __init__(self, pieces: Iterable[str], step: Callable[[str, str], float]):
        self._pieces = set(pieces)
        self._openings = {
            piece[:length] for piece in self._pieces for length in range(len(piece))
        }
        self._longest = max(map(len, self._pieces))
        self._steps = Memo(
            lambda piece: Memo(lambda previous: step(previous, piece), capacity=2048)
        )
        self._moves = Memo(self._move)

    def commits(self, text: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of the best path in chunks, as they become final."""
        # back_pointers[-1] is the best piece ending at the current position; back_pointers[0] is committed.
        back_pointers = [""]
        path_scores = deque([0.0], self._longest)
        transitions = self._moves
        prefix = ""
        next_check = 2 * self._longest
        for char in text:
            prefix, candidates = transitions[prefix + char]
            best_score = -math.inf
            for piece, offset, step_scores in candidates:
                score = path_scores[offset] + step_scores[back_pointers[offset]]
                if score > best_score:
                    best_score, best_piece = score, piece
                    if not score:
                        break
            back_pointers.append(best_piece)
            path_scores.append(best_score)

            if len(back_pointers) > next_check:
                if convergence_point := _find_convergence_point(
                    back_pointers, survivors=len(prefix) + 1
                ):
                    yield _path(back_pointers, convergence_point)
                    del back_pointers[:convergence_point]
                next_check = 2 * max(len(back_pointers), self._longest)
        yield _path(back_pointers, len(back_pointers) - 1)

    def _move(self, context: str) -> tuple[str, tuple]:
        """Return the longest suffix of ``context`` that a piece can extend, and its suffix pieces, longest first."""
        suffixes = [context[start:] for start in range(len(context) + 1)]
        candidates = tuple(
            (s, -len(s), self._steps[s])
            for s in suffixes
            if s in self._pieces or len(s) == 1
        )
        return next(s for s in suffixes if s in self._openings), candidates


class Merges:
    """Check which BPE pieces can be adjacent. Merges apply highest score first, with ties going to the leftmost."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._histories = Memo(self._history)

    def step(self, previous: str, piece: str) -> float:
        """Return 0 if both pieces form without a merge across their boundary, otherwise ``-inf``."""
        left = self._histories[previous]
        right = self._histories[piece]
        if right[-1][1] != piece:
            return -math.inf
        left_idx = right_idx = 0
        while previous:
            (left_score, _, tail), (right_score, head, _) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return -math.inf
            if right_score > left_score:
                right_idx += 1
            elif left_score > -math.inf:
                left_idx += 1
            else:
                break
        return 0.0

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each stage of merging a piece's characters."""
        symbols, history = list(piece) or [""], []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return history
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]


class PieceCodec:
    """Encode and decode Arrow arrays. ``sentencepiece`` is only used to read the model and normalise text."""

    def __init__(self, path: str | None = None):
        self._file = tokenizer_file(path, DEFAULT_MODEL).read_bytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        All paths converge between two characters that are never adjacent within a piece, e.g. between
        words. The segments between these boundaries repeat often, so each is searched once and cached.
        """
        normalised = [self._model.normalize(text or "") for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(normalised).encode(_FIXED_WIDTH), "<u4")
        text_bounds = np.cumsum([0, *map(len, normalised)])
        alphabet_index, adjacency = self._joins
        char_indices = alphabet_index.take(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~adjacency.take(
            char_indices[:-1] * len(adjacency) + char_indices[1:]
        )
        is_boundary[text_bounds] = True

        bounds = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(bounds * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        packed = [
            *map(
                self._packed_ids.__getitem__,
                segments.dictionary.to_numpy(zero_copy_only=False),
            )
        ]
        id_offsets = np.cumsum([0, *map(len, packed)], dtype=np.int32) // 4
        ids = pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(b"".join(packed), np.int32)
        ).take(segments.indices)
        text_offsets = ids.offsets.take(np.searchsorted(bounds, text_bounds))
        return pa.ListArray.from_arrays(text_offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids into text."""
        vocab_size = self._model.get_piece_size()
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, self._model.unk_id()
        )
        offsets = np.cumsum(
            [0, *ids.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )

        # Look up each text's first non-empty token in the second half of the table, which omits the dummy prefix.
        non_empty = np.append(
            np.flatnonzero(pc.binary_length(self._surfaces).to_numpy()[flat_ids]),
            len(flat_ids),
        )
        first_indices = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        flat_ids[first_indices[first_indices < offsets[1:]]] += vocab_size
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(flat_ids), mask=ids.is_null()
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"")).to_pylist()
        return [
            None if text is None else text.decode(errors="replace") for text in joined
        ]

    @cached_property
    def search(self) -> Viterbi:
        """The Viterbi search for this model. If all scores are integers, they are treated as BPE merge ranks."""
        scores = {
            piece: self._model.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        if all(score.is_integer() for score in scores.values()):
            return Viterbi(scores, Merges(scores).step)
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        return Viterbi(scores, lambda previous, piece: scores.get(piece, unknown_score))

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._file)

    @cached_property
    def _ids(self) -> dict[str, int]:
        model = self._model
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        return {
            model.id_to_piece(i): i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        }

    @cached_property
    def _joins(self) -> tuple[np.ndarray, np.ndarray]:
        """A compact index for each code point, and a matrix of the index pairs that are adjacent in some piece."""
        bigrams = np.array(
            [pair for piece in self._ids for pair in pairwise(map(ord, piece))], int
        ).reshape(-1, 2)
        alphabet = np.unique(bigrams)
        alphabet_index = np.zeros(sys.maxunicode + 1, np.int32)
        alphabet_index[alphabet] = np.arange(1, len(alphabet) + 1)
        adjacency = np.zeros((len(alphabet) + 1,) * 2, bool)
        adjacency[*alphabet_index[bigrams.T]] = True
        return alphabet_index, adjacency

    @cached_property
    def _packed_ids(self) -> Memo:
        pack_piece = Memo(self._pack).__getitem__
        search = self.search.commits
        return Memo(
            lambda segment: b"".join(
                map(
                    pack_piece,
                    chain.from_iterable(search(segment.decode(_FIXED_WIDTH))),
                )
            )
        )

    def _pack(self, piece: str) -> bytes:
        """Serialise a piece's id, using byte fallback for unknown characters if the model supports it."""
        if piece in self._ids:
            return array("i", [self._ids[piece]]).tobytes()
        byte_ids = [
            self._model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()
        ]
        return array(
            "i",
            byte_ids if self._model.is_byte(byte_ids[0]) else [self._model.unk_id()],
        ).tobytes()

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of each id, followed by a copy without the dummy prefix space added by encoding."""
        dummy_prefix = SPACE if self._model.normalize("a").startswith(SPACE) else ""
        piece_ids = range(self._model.get_piece_size())
        return pa.array(
            [
                self._surface(i, prefix)
                for prefix in ("", dummy_prefix)
                for i in piece_ids
            ],
            pa.binary(),
        )

    def _surface(self, piece_id: int, prefix: str) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self._model.is_unknown(piece_id):
            return UNKNOWN_TEXT.encode()
        return (
            b""
            if self._model.is_control(piece_id)
            else piece.removeprefix(prefix).replace(SPACE, " ").encode()
        )


def _find_convergence_point(back_pointers: list[str], survivors: int) -> int:
    """Return the latest boundary common to all paths ending at the last ``survivors`` boundaries."""
    frontier = set(range(len(back_pointers) - survivors, len(back_pointers)))
    while len(frontier) > 1:
        frontier.remove(latest := max(frontier))
        frontier.add(latest - len(back_pointers[latest]))
    return frontier.pop()


def _path(back_pointers: list[str], end: int) -> list[str]:
    path = []
    while end:
        path.append(piece := back_pointers[end])
        end -= len(piece)
    return path[::-1]
