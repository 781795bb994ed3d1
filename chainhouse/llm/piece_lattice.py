"""SentencePiece tokenization as a best-path (Viterbi) problem in the max-plus semiring.

The nodes of a text's lattice are its character boundaries, and every occurrence of a piece is an edge. For a unigram
model, an edge's weight is its piece's score, and the best path is the encoding. A BPE model has no such scores, but
its encoding is the only path on which every pair of adjacent pieces is compatible, meaning that their concatenation
encodes to the same two pieces (Berglund and van der Merwe, 2023). A BPE edge therefore has weight 0 after a
compatible piece and negative infinity after any other. In both cases, the two sides of a split point depend on each
other only through the piece that covers it.
"""

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from chainhouse.llm.batches import (
    Ragged,
    WordCache,
    code_points,
    find_sorted_low_cardinality,
    concat_ranges,
    run_start_mask,
    mix64,
)

SPACE_MARKER = "▁"
WORD_START_PATTERN = re.compile("(?<=[^ ]) ")
# Sentinel outside the Unicode range that terminates each text in a lattice.
STOP_CODE_POINT = 2**21 - 1
# Appended to a serialized model, this clears add_dummy_prefix and remove_extra_whitespaces in its normalizer_spec.
PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
SLICE_BYTES = 2**18
PAIR_CACHE_BITS = 21


class Lattice(NamedTuple):
    """The concatenated nodes of several texts, each with its next character and its best path's score and last piece."""

    characters: Ragged
    scores: np.ndarray
    last: np.ndarray


class Vocabulary:
    """The vocabulary of a serialized model. No piece may span multiple words, which is the SentencePiece default."""

    def __init__(self, model: bytes):
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._model = SentencePieceProcessor(
            model_proto=model + PRESERVE_WHITESPACE_SPEC
        )
        self._is_unigram = _supports_nbest(self._model)
        self._adds_space = self._normalizer.normalize("a").startswith(SPACE_MARKER)
        # The unknown piece is compatible with every piece, so it also marks the start and end of a text.
        self.unknown = self._model.unk_id()

        ids = list(range(self._model.piece_size()))
        self._pieces = [
            piece.replace(SPACE_MARKER, " ") for piece in self._model.id_to_piece(ids)
        ]
        if any(map(WORD_START_PATTERN.search, self._pieces)):
            raise ValueError("Models whose pieces span several words are not supported")
        self._ids = {self._pieces[i]: i for i in ids if self._is_usable(i)}
        self.longest = max(map(len, self._ids))
        self._lengths = np.array(
            [1 if i == self.unknown else len(self._pieces[i]) for i in ids]
        )
        self._scores = np.array(self._model.get_score(ids))
        self._scores[self.unknown] = self._scores.min() - 10
        self._byte_ids = np.array([i for i in ids if self._model.is_byte(i)], np.int32)
        self._surfaces = pa.array(map(self._surface, ids), pa.binary())

        prefixes = {
            piece[:end] for piece in self._ids for end in range(1, len(piece) + 1)
        }
        # Number the nodes breadth-first so that the trie's edge keys are sorted.
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(["", *prefixes])}
        self._trie = np.array(
            [
                node_ids[prefix[:-1]] * (STOP_CODE_POINT + 1) + ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self._trie_pieces = np.array(
            [self._ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

        bigram_keys = {
            ord(left) * STOP_CODE_POINT + ord(right)
            for piece in self._ids
            for left, right in pairwise(piece)
        }
        self._neighbours = np.array(sorted(bigram_keys))
        self._word_ids = WordCache(pa.list_(pa.int32()), SLICE_BYTES)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, replacing its space markers with plain spaces."""
        return pa.array(
            [
                self._normalizer.normalize(text).replace(SPACE_MARKER, " ")
                for text in texts.to_pylist()
            ]
        )

    def encode(self, normalized_texts: pa.Array) -> pa.Array:
        """Return the piece ids on each text's best path. No piece spans words, so each distinct word is encoded once."""
        text_bytes = Ragged.from_blobs(normalized_texts, np.uint8)
        word_starts = np.append(
            (text_bytes.values == ord(" ")) & run_start_mask(text_bytes.values), True
        )
        word_starts[text_bytes.offsets] = True
        word_starts = np.flatnonzero(word_starts)
        words = (
            Ragged(text_bytes.values, np.diff(word_starts))
            .to_blobs()
            .view(pa.string())
            .dictionary_encode()
        )
        ids = self._word_ids.apply(self._best_paths, words.dictionary).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_starts, text_bytes.offsets)),
            ids.values,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, or to null if the list is or contains null. Invalid UTF-8 becomes U+FFFD."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids.flatten()), mask=ids.is_null()
        )
        dummy_prefix = b" " if self._adds_space else b""
        raw_texts = pc.binary_join(surfaces, b"").to_pylist()
        return pa.array(
            [
                raw and raw.removeprefix(dummy_prefix).decode(errors="replace")
                for raw in raw_texts
            ],
            pa.string(),
        )

    def transfer(
        self, text: str, entry_pos: int | None, exit_pos: int | None
    ) -> tuple[np.ndarray, list[int]]:
        """Return the transfer matrix between two split points, and the start positions of the exit pieces.

        The matrix holds the best score from each piece covering `entry_pos` to each piece covering `exit_pos`. None
        means the start or end of the document. All paths agree between the first and last forced boundary, so that
        span is replaced with a single unknown character.
        """
        entries = [(0, self.unknown)]
        if entry_pos is not None:
            entries = [
                (start + self._lengths[piece], piece)
                for start, piece in self._covering(text, entry_pos)
            ]
        exits = (
            [(len(text), self.unknown)]
            if exit_pos is None
            else self._covering(text, exit_pos)
        )
        (entry_ends, entry_pieces), (exit_starts, exit_pieces) = (
            np.array(entries).T,
            np.array(exits).T,
        )

        chars, n_skipped = code_points(pa.array([text])).values, 0
        boundaries = entry_ends.max() + self._breaks(
            chars[entry_ends.max() : exit_starts.min()]
        )
        if len(boundaries):
            chars = np.concatenate(
                [chars[: boundaries[0]], [STOP_CODE_POINT - 1], chars[boundaries[-1] :]]
            )
            n_skipped = boundaries[-1] - boundaries[0] - 1
        suffixes = Ragged(
            np.concatenate([chars[end:] for end in entry_ends]), len(chars) - entry_ends
        )
        lattice = self._forward(suffixes, entry_pieces)
        exit_nodes = (
            (lattice.characters.offsets[:-1] - entry_ends)[:, None]
            + exit_starts
            - n_skipped
        )
        exit_weights = self._weights(
            lattice.last[exit_nodes].ravel(), np.tile(exit_pieces, len(entries))
        )
        return (
            lattice.scores[exit_nodes] + exit_weights.reshape(exit_nodes.shape),
            exit_starts.tolist(),
        )

    def _covering(self, text: str, position: int) -> list[tuple[int, int]]:
        """Return the start and piece id of every edge that covers the character at `position`."""
        spans = (
            (start, text[start:end])
            for start in range(max(0, position - self.longest + 1), position + 1)
            for end in range(position + 1, min(len(text), start + self.longest) + 1)
        )
        known_edges = [
            (start, self._ids[piece]) for start, piece in spans if piece in self._ids
        ]
        return (
            known_edges
            if text[position] in self._ids
            else [*known_edges, (position, self.unknown)]
        )

    def _breaks(self, chars: np.ndarray) -> np.ndarray:
        """Return the forced boundaries on every path: positions between two characters that are adjacent in no piece."""
        bigram_keys = chars[:-1].astype(np.int64) * STOP_CODE_POINT + chars[1:]
        return 1 + np.flatnonzero(
            find_sorted_low_cardinality(self._neighbours, bigram_keys) < 0
        )

    def _best_paths(self, words: pa.Array) -> pa.Array:
        chars = code_points(words)
        boundaries = np.sort(
            np.concatenate([chars.offsets, self._breaks(chars.values)])
        )
        boundaries = boundaries[run_start_mask(boundaries)]
        lattice = self._forward(Ragged(chars.values, np.diff(boundaries)), self.unknown)
        offsets = lattice.characters.offsets
        on_path = np.zeros(len(lattice.last), bool)
        start_nodes, nodes = offsets[:-1], offsets[1:] - 1
        while (is_active := nodes > start_nodes).any():
            start_nodes = start_nodes[is_active]
            nodes = nodes[is_active]
            on_path[nodes] = True
            nodes = nodes - self._lengths[lattice.last[nodes]]

        token_counts = on_path.astype(np.int64)
        is_byte_fallback = (
            on_path & (lattice.last == self.unknown) & bool(len(self._byte_ids))
        )
        fallback_chars = lattice.characters.values[np.flatnonzero(is_byte_fallback) - 1]
        token_counts[is_byte_fallback] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], fallback_chars, side="right"
        )
        ids = np.repeat(lattice.last, token_counts)
        ids[np.repeat(is_byte_fallback, token_counts)] = self._byte_ids[
            list("".join(map(chr, fallback_chars.tolist())).encode())
        ]
        word_starts = offsets[np.searchsorted(boundaries, chars.offsets[:-1])]
        return Ragged(ids, np.add.reduceat(token_counts, word_starts)).to_lists()

    def _forward(self, chars: Ragged, previous_pieces: np.ndarray | int) -> Lattice:
        """Run the Viterbi forward pass on all texts together, relaxing edges one character position at a time."""
        terminated_chars = Ragged(
            np.insert(chars.values, chars.offsets[1:], STOP_CODE_POINT),
            chars.lengths + 1,
        )
        scores = np.full(len(terminated_chars.values), -np.inf)
        last_pieces = np.full(len(terminated_chars.values), self.unknown, np.int32)
        (
            scores[terminated_chars.offsets[:-1]],
            last_pieces[terminated_chars.offsets[:-1]],
        ) = (0, previous_pieces)

        starts, pieces = self._edges(terminated_chars.values)
        positions = concat_ranges(0, terminated_chars.lengths)[starts].astype(
            np.min_scalar_type(terminated_chars.lengths.max())
        )
        order = np.argsort(positions, kind="stable")
        starts, pieces = starts[order], pieces[order]
        ends = starts + self._lengths[pieces]
        for low, high in pairwise([0, *np.cumsum(np.bincount(positions)).tolist()]):
            start = starts[low:high]
            piece = pieces[low:high]
            end = ends[low:high]
            candidate_scores = scores[start] + self._weights(last_pieces[start], piece)
            is_better = candidate_scores > scores[end]
            scores[end[is_better]], last_pieces[end[is_better]] = (
                candidate_scores[is_better],
                piece[is_better],
            )
        return Lattice(terminated_chars, scores, last_pieces)

    def _edges(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of every edge by traversing the trie from all positions at once."""
        starts, pieces = [], []
        active_starts = np.flatnonzero(chars != STOP_CODE_POINT)
        nodes = np.zeros(len(active_starts), np.int64)
        for depth in range(self.longest):
            transitions = find_sorted_low_cardinality(
                self._trie, nodes * (STOP_CODE_POINT + 1) + chars[active_starts + depth]
            )
            matched_pieces = np.where(
                transitions >= 0, self._trie_pieces[transitions], -1
            )
            if depth == 0:
                matched_pieces[matched_pieces < 0] = self.unknown
            starts.append(active_starts[matched_pieces >= 0])
            pieces.append(matched_pieces[matched_pieces >= 0])
            active_starts = active_starts[transitions >= 0]
            nodes = transitions[transitions >= 0] + 1
            if not len(active_starts):
                break
        return np.concatenate(starts), np.concatenate(pieces)

    def _weights(self, previous_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._is_unigram:
            return self._scores[pieces]
        pair_keys = previous_pieces.astype(np.uint64) * len(
            self._pieces
        ) + pieces.astype(np.uint64)
        slots = (mix64(pair_keys) >> (64 - PAIR_CACHE_BITS)).view(np.int64)
        cache_entries = self._pair_cache[slots]
        is_miss = cache_entries >> 1 != pair_keys
        if is_miss.any():
            missing_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            cache_entries[is_miss] = self._pair_cache[slots[is_miss]] = (
                missing_keys << 1 | self._stay_apart(missing_keys)
            )[inverse]
        return np.where(cache_entries & 1, 0.0, -np.inf)

    @cached_property
    def _pair_cache(self) -> np.ndarray:
        """Direct-mapped cache. Each slot holds the latest piece pair hashed to it, with its compatibility in the low bit."""
        return np.full(2**PAIR_CACHE_BITS, np.iinfo(np.uint64).max)

    def _stay_apart(self, pair_keys: np.ndarray) -> np.ndarray:
        id_pairs = np.column_stack(np.divmod(pair_keys, len(self._pieces))).tolist()
        texts = [self._pieces[left] + self._pieces[right] for left, right in id_pairs]
        encoded = self._model.encode(texts, num_threads=1)
        return np.array(
            [
                ids == pair or self.unknown in pair
                for ids, pair in zip(encoded, id_pairs)
            ]
        )

    def _is_usable(self, piece_id: int) -> bool:
        model = self._model
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
            or model.is_byte(piece_id)
        ):
            return False
        return self._is_unigram or model.encode(self._pieces[piece_id]) == [piece_id]

    def _surface(self, piece_id: int) -> bytes:
        if self._model.is_byte(piece_id):
            return bytes.fromhex(self._pieces[piece_id][3:5])
        is_special = self._model.is_control(piece_id) or piece_id == self.unknown
        return (
            self._model.decode([piece_id]) if is_special else self._pieces[piece_id]
        ).encode()


class _Product(NamedTuple):
    matrix: np.ndarray
    halves: tuple["_Product", ...]


def best_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state between each pair of adjacent transfer matrices on the best path from state 0 to state 0.

    The max-plus product is associative, so it is computed as a balanced tree. A top-down backtracking pass then
    selects the best state between each node's two children.
    """

    def build_product_tree(factors: Sequence[np.ndarray]) -> _Product:
        if len(factors) == 1:
            return _Product(factors[0], ())
        left = build_product_tree(factors[: len(factors) // 2])
        right = build_product_tree(factors[len(factors) // 2 :])
        return _Product(
            (left.matrix[:, :, None] + right.matrix).max(axis=1), (left, right)
        )

    def backtrack(product: _Product, start_state: int, end_state: int) -> list[int]:
        if not product.halves:
            return []
        left, right = product.halves
        mid_state = int(
            np.argmax(left.matrix[start_state] + right.matrix[:, end_state])
        )
        return [
            *backtrack(left, start_state, mid_state),
            mid_state,
            *backtrack(right, mid_state, end_state),
        ]

    return backtrack(build_product_tree(matrices), 0, 0)


def _supports_nbest(model: SentencePieceProcessor) -> bool:
    """Check whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
