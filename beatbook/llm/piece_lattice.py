"""SentencePiece segmentation as a best-path (Viterbi) search that can run chunk by chunk.

For a unigram model, the best path maximises the sum of piece scores. BPE can also be expressed as
a path search: its segmentation is the only one in which every pair of adjacent pieces is unchanged
when re-encoded in isolation (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
Transitions between such compatible pieces have weight 0, and all others have negative infinity.

Each piece belongs to the chunk it starts in. The state at a chunk boundary is the last piece that
starts before the boundary, represented by its start and end offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from beatbook.llm.piece_trie import PieceTrie
from beatbook.llm.words import (
    WordEncoder,
    Words,
    counts_to_bounds,
    slice_utf8,
    dictionary,
    expand_ids,
    pack_ids,
    pack_lists,
)

State = tuple[int, int]

# Out-of-vocabulary characters score this much below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
# Runs of up to this many characters are vectorised. Longer runs are too rare to gain from batching.
_SHORT_RUN = 64


class Chunk(NamedTuple):
    """The span `text[start:stop]`. The rest of `text` provides left and right context."""

    text: str
    start: int
    stop: int


class Lattice:
    """Segmentation lattice for normalised text, with spaces representing the word boundary marker.

    `pieces` maps each piece to its id and score. If `merging` is true, the scores are BPE merge
    priorities. Out-of-vocabulary characters fall back to the `byte_ids` of their UTF-8 bytes.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        merging: bool,
    ) -> None:
        self.longest = max(map(len, pieces))
        self._ids = {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._byte_ids, self._merging = byte_ids, merging
        weights = dict.fromkeys(pieces, 0.0) if merging else self._scores
        # Prefixes that are not pieces themselves have a weight of None.
        self._weights = {
            piece[:end]: None for piece in pieces for end in range(2, len(piece))
        }
        self._weights |= weights
        self._unknown = (
            0.0 if merging else min(self._scores.values()) - _UNKNOWN_PENALTY
        )
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for left, right in {
            pair for piece in pieces for pair in pairwise(piece.encode())
        }:
            self._joined[left, right] = True
        self._stay_apart = lru_cache(2**18)(self._stay_apart)
        self.transfer_matrix = lru_cache(16)(self.transfer_matrix)
        self._trie = PieceTrie(
            weights, self._unknown, self._stay_apart if merging else None
        )
        self._node_ids = np.array(
            [self._ids.get(text, -1) for text in self._trie.nodes], np.int32
        )
        self._encoder = WordEncoder(self._encode_runs)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode whole texts, returning the flattened best-path ids and each text's offsets.

        Adjacent bytes that are never adjacent within a piece mark a split point shared by all
        paths, so each distinct run between split points is encoded only once.
        """
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        text_offsets = counts_to_bounds(list(map(len, encoded)))
        byte_values = np.frombuffer(data, np.uint8).astype(np.uint16)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._joined.take(byte_values[:-1] << 8 | byte_values[1:])
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        runs = Words(
            *dictionary(slice_utf8(data, splits)), splits.searchsorted(text_offsets)
        )
        return expand_ids(self._encoder(runs.distinct), runs)

    def chunks(self, text: str, size: int) -> Iterator[Chunk]:
        """Yield chunks of up to `size` characters, with the context their boundary states need."""
        for start in range(0, len(text), size):
            overlap = min(start, self.longest)
            stop = min(start + size, len(text))
            yield Chunk(
                text[start - overlap : stop + self.longest],
                overlap,
                overlap + stop - start,
            )

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Return the best score from each entry state of the chunk to each exit state.

        The span between the first and last split points adds the same amount to every score, so it
        is skipped.
        """
        text, start, stop = chunk
        entries = self._states(text, start)
        exits = self._states(text, stop)
        if not (splits := self._outer_cuts(chunk)):
            return np.array(
                [self._exit_scores(text, entry, stop, exits) for entry in entries]
            )
        first, last = splits
        heads = [
            self._paths(text[:first], entry, first).get(first) for entry in entries
        ]
        tail_scores = self._exit_scores(text, (last, last), stop, exits)
        return np.add.outer(
            [head[0] if head else -np.inf for head in heads], tail_scores
        )

    def backtrace(self, chunk: Chunk, entry_idx: int, exit_idx: int) -> np.ndarray:
        """Return the chunk's piece ids for the given row and column of its transfer matrix."""
        text, start, stop = chunk
        source = self._states(text, start)[entry_idx]
        target = self._states(text, stop)[exit_idx]
        if not (splits := self._outer_cuts(chunk)):
            return np.array(self._path_ids(text, source, stop, target[1]), np.int32)
        first, last = splits
        head = self._path_ids(text[:first], source, first, first)
        tail = self._path_ids(text, (last, last), stop, target[1])
        return np.concatenate([head, self.encode([text[first:last]])[0], tail]).astype(
            np.int32
        )

    def _states(self, text: str, boundary: int) -> list[State]:
        if not boundary:
            return [(0, 0)]
        return [
            (start, end)
            for start in range(max(0, boundary - self.longest), boundary)
            for end in range(boundary, min(len(text), start + self.longest) + 1)
            if end - start == 1 or text[start:end] in self._ids
        ]

    def _outer_cuts(self, chunk: Chunk) -> tuple[int, int] | None:
        def is_split(pos: int) -> bool:
            prev_byte = chunk.text[pos - 1].encode()[-1]
            next_byte = chunk.text[pos].encode()[0]
            return not pos or not self._joined[prev_byte, next_byte]

        positions = range(chunk.start, chunk.stop)
        first = next(filter(is_split, positions), None)
        return (
            None
            if first is None
            else (first, next(filter(is_split, reversed(positions))))
        )

    def _exit_scores(
        self, text: str, entry: State, stop: int, exits: list[State]
    ) -> list[float]:
        paths = self._paths(text, entry, stop)
        scores = {(start, end): score for end, (score, start) in paths.items()}
        return [scores.get(state, -np.inf) for state in exits]

    def _paths(
        self, text: str, entry: State, stop: int
    ) -> dict[int, tuple[float, int]]:
        """Map each reachable end offset to its best score and the start of its last piece.

        Only pieces that start before `stop` are considered.
        """
        weights = self._weights
        merging = self._merging
        is_compatible = self._stay_apart
        best = {entry[1]: (0.0, entry[0])}
        for start in range(entry[1], stop):
            if start not in best:
                continue
            score, prev_start = best[start]
            prev_piece = text[prev_start:start]
            for end in range(start + 1, len(text) + 1):
                piece = text[start:end]
                if piece in weights:
                    weight = weights[piece]
                elif end > start + 1:
                    break
                else:
                    weight = self._unknown
                if weight is None or (end in best and best[end][0] >= score + weight):
                    continue
                if not merging or is_compatible(prev_piece, piece):
                    best[end] = score + weight, start
        return best

    def _path_ids(self, text: str, entry: State, stop: int, end: int) -> list[int]:
        best, ids = self._paths(text, entry, stop), []
        while end > entry[1]:
            start = best[end][1]
            piece, end = text[start:end], start
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
        return ids[::-1]

    def _encode_runs(self, runs: list[str]) -> pa.Array:
        is_long = np.fromiter(map(len, runs), int) > _SHORT_RUN
        short = self._encode_together(list(compress(runs, ~is_long)))
        long = [
            self._path_ids(run, (0, 0), len(run), len(run))
            for run in compress(runs, is_long)
        ]
        original_order = is_long.argsort(kind="stable").argsort()
        return pa.concat_arrays([short, pack_lists(long)]).take(original_order)

    def _encode_together(self, runs: list[str]) -> pa.Array:
        """Batch-encode runs into packed ids: one at each piece's end, or one per fallback byte."""
        path = self._trie.best_paths(runs)
        encoded = [run.encode() for run in runs]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        is_lead_byte = data & 0xC0 != 0x80
        nodes = path[is_lead_byte.cumsum() - 1]
        ids = self._node_ids[nodes]
        has_id = (nodes >= 0) & (is_lead_byte | (ids < 0))
        ids = np.where(
            ids[has_id] < 0, np.take(self._byte_ids, data[has_id]), ids[has_id]
        )
        return pack_ids(
            ids, counts_to_bounds(has_id)[counts_to_bounds(list(map(len, encoded)))]
        )

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE-encoding the concatenated pieces yields the same two pieces.

        The highest-priority pair is merged first, with ties going to the leftmost pair.
        """
        symbols = list(prev_piece + piece)
        scores = self._scores
        while len(symbols) > 1:
            priorities = [
                scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -np.inf:
                break
            merge_idx = priorities.index(max_priority)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return symbols == ([prev_piece, piece] if prev_piece else [piece])


def find_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary of consecutive chunks, including both ends.

    Adjacent transfer matrices are multiplied in the max-plus semiring as a tree reduction. A
    top-down pass then recovers the argmax state of each product.
    """
    levels = []
    while len(matrices) > 1:
        pairs = list(zip(matrices[::2], matrices[1::2]))
        levels.append(pairs)
        products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
        matrices = [*products, *matrices[2 * len(pairs) :]]
    states = [0, int(matrices[0][0].argmax())]
    for pairs in reversed(levels):
        child_states = []
        for (left, right), (entry_idx, exit_idx) in zip(pairs, pairwise(states)):
            child_states += [
                entry_idx,
                int((left[entry_idx] + right[:, exit_idx]).argmax()),
            ]
        states = child_states + states[len(pairs) :]
    return states
