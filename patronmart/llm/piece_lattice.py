"""Find the SentencePiece BPE encoding in the lattice of all pieces that occur in a text.

BPE does not maximise a sum of scores, so edge relaxation uses a compatibility rule instead. A path
is the BPE encoding if and only if every adjacent pair of pieces, encoded in isolation, yields the
same pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). At each position,
exactly one incoming edge is therefore compatible with the edge selected at its start, and that
edge is selected.
"""

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from patronmart.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
)
from patronmart.llm.suffixes import find_occurrences
from patronmart.llm.words import TOKEN_ID_DTYPE

SPACE_MARK = "▁"
_CACHE_SLOTS = 2_097_143


class PieceLattice:
    """Lattice-based BPE encoder. Its tables are keyed by piece id and scale with the vocabulary."""

    def __init__(self, model: SentencePieceProcessor):
        self.size = model.get_piece_size()
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(n).replace(SPACE_MARK, " "): n
            for n in range(self.size)
            if not any(check(n) for check in special_checks)
        }
        scores = {piece: model.get_score(n) for piece, n in ids.items()}

        # For each piece and merge step, store the first and last parts and the next merge's score.
        shape = (self.size, max(map(len, ids)))
        self.patterns = np.zeros(shape, np.uint32)
        self.heads, self.tails = np.full((2, *shape), self.unknown, np.int32)
        self.next_scores = np.full(shape, -np.inf, np.float32)
        for piece, piece_id in ids.items():
            steps = _merge_steps(piece, scores)
            if steps[-1][0] == [piece]:
                self.patterns[piece_id, : len(piece)] = [
                    ord(char) + 1 for char in piece
                ]
                self.heads[piece_id, : len(steps)] = [
                    ids[parts[0]] for parts, _ in steps
                ]
                self.tails[piece_id, : len(steps)] = [
                    ids[parts[-1]] for parts, _ in steps
                ]
                self.next_scores[piece_id, : len(steps)] = [score for _, score in steps]
        self.reachable = np.flatnonzero(self.patterns[:, 0])
        self.lengths = np.maximum(np.count_nonzero(self.patterns, axis=1), 1)

        merges = {self.size**2: -np.inf} | {
            ids[piece[:n]] * self.size + ids[piece[n:]]: score
            for piece, score in scores.items()
            for n in range(1, len(piece))
            if piece[:n] in ids and piece[n:] in ids
        }
        self.merge_pairs = np.array(sorted(merges))
        self.merge_scores = np.array(
            [merges[pair] for pair in sorted(merges)], np.float32
        )
        self._verdicts = None

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each UTF-8 word as token ids, using byte fallback for unknown characters."""
        data, offsets = to_bytes_and_offsets(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_ends = np.searchsorted(byte_starts, offsets[1:])
        symbols = np.insert(code_points + 1, word_ends, 0)
        byte_starts = np.insert(byte_starts, word_ends, offsets[1:])

        starts, pieces = self._path(symbols)
        # Word separators are unknown characters with a byte length of zero, so they emit no ids.
        is_unknown = pieces == self.unknown
        counts = np.where(is_unknown, np.diff(byte_starts)[starts], 1)
        ids = np.repeat(pieces, counts).astype(TOKEN_ID_DTYPE)
        fallback_bytes = data[
            concat_ranges(byte_starts[starts[is_unknown]], counts[is_unknown])
        ]
        ids[np.repeat(is_unknown, counts)] = self.byte_ids[fallback_bytes]
        word_offsets = np.append(0, sizes_to_offsets(counts)[:-1][symbols[starts] == 0])
        return to_binary_array(ids, word_offsets * TOKEN_ID_DTYPE.itemsize)

    def _path(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and piece ids of the edges on the BPE path, in order."""
        starts, pattern_indices = find_occurrences(
            symbols, self.patterns[self.reachable]
        )
        pieces = self.reachable[pattern_indices]
        ends = starts + self.lengths[pieces]

        # Split the text at positions that no edge crosses, and process all segments in lockstep.
        positions = np.arange(len(symbols) + 1)
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == positions
        depths = ends - np.maximum.accumulate(positions * is_boundary)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )

        selected_ids = np.full(len(positions), self.unknown)
        for edges in np.split(order, np.cumsum(np.bincount(depths))):
            start, piece = starts[edges], pieces[edges]
            previous_piece = np.where(
                is_boundary[start], self.unknown, selected_ids[start]
            )
            compatible_edges = edges[self._get_on(previous_piece * self.size + piece)]
            selected_ids[ends[compatible_edges]] = pieces[compatible_edges]

        on_path = np.zeros(len(positions), bool)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - self.lengths[selected_ids[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        return (
            positions[on_path] - self.lengths[selected_ids[on_path]],
            selected_ids[on_path],
        )

    def _get_on(self, pairs: np.ndarray) -> np.ndarray:
        """Check pair compatibility, memoising `_stay_apart` in a direct-mapped cache."""
        if self._verdicts is None:
            self._verdicts = np.full(_CACHE_SLOTS, -1)
        entries = self._verdicts[pairs % _CACHE_SLOTS]
        if (is_miss := entries >> 1 != pairs).any():
            uncached, inverse = np.unique(pairs[is_miss], return_inverse=True)
            new_entries = self._verdicts[uncached % _CACHE_SLOTS] = (
                uncached << 1 | self._stay_apart(uncached)
            )
            entries[is_miss] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and check that no merge across their boundary takes priority."""
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left, right = (
            piece_ids * self.heads.shape[1] for piece_ids in np.divmod(pairs, self.size)
        )
        while len(pending):
            boundary_pair = self.tails.take(left).astype(
                np.int64
            ) * self.size + self.heads.take(right)
            index = np.searchsorted(self.merge_pairs, boundary_pair)
            boundary_score = np.where(
                self.merge_pairs[index] == boundary_pair,
                self.merge_scores[index],
                -np.inf,
            )
            left_score = self.next_scores.take(left)
            right_score = self.next_scores.take(right)
            # When scores tie, the leftmost merge is applied first.
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_compatible[pending[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible


def _merge_steps(piece: str, scores: dict[str, float]) -> list[tuple[list[str], float]]:
    """Run BPE on `piece` and return the parts and the next merge's score at each step."""
    parts, steps = list(piece), []
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in zip(parts, parts[1:])
        ]
        steps.append((parts, best_score := max(pair_scores, default=-np.inf)))
        if best_score == -np.inf:
            return steps
        index = pair_scores.index(best_score)
        parts = [*parts[:index], parts[index] + parts[index + 1], *parts[index + 2 :]]
