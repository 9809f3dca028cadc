"""Vectorised Viterbi search over many short text runs, one character position at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd

from beatbook.llm.scripts import to_code_points
from beatbook.llm.words import counts_to_bounds

_CODE_POINT_BITS = 21
# A prime size distributes node pairs evenly across cache slots.
_PAIR_CACHE_SIZE = 2_097_143


class PieceTrie:
    """A trie with one numbered node per piece prefix. Node 0 represents any unknown character.

    `weights` maps every piece to its weight, and characters without a piece get `unknown_weight`.
    If provided, `can_follow(previous, piece)` determines whether a transition is allowed, with ''
    as the previous piece at the start of a run.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        unknown_weight: float,
        can_follow: Callable[[str, str], bool] | None,
    ) -> None:
        characters = sorted(set("".join(weights)))
        prefixes = sorted(
            {piece[:end] for piece in weights for end in range(2, len(piece) + 1)}
        )
        self.nodes = ["", *characters, *prefixes]
        node_ids = {text: node_id for node_id, text in enumerate(self.nodes)}
        self._first_longer = 1 + len(characters)
        self._roots = np.zeros(sys.maxunicode + 1, np.int64)
        self._roots[to_code_points("".join(characters))] = range(1, self._first_longer)
        self._edges = pd.Index(
            [
                node_ids[text[:-1]] << _CODE_POINT_BITS | ord(text[-1])
                for text in prefixes
            ],
            np.int64,
        )
        self._lengths = np.array([max(1, len(text)) for text in self.nodes])
        self._weights = np.array(
            [
                weights.get(text, -np.inf if len(text) > 1 else unknown_weight)
                for text in self.nodes
            ]
        )
        self._may_follow = can_follow
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)

    def best_paths(self, runs: Sequence[str]) -> np.ndarray:
        """Return the node of the best-path piece ending at each character, or -1 if there is none.

        Runs must be non-empty.
        """
        code_points = to_code_points("".join(runs)).astype(np.int64)
        bounds = counts_to_bounds(np.fromiter(map(len, runs), np.int64))
        scores = np.full(len(code_points), -np.inf)
        pieces = np.zeros(len(code_points), np.int64)

        starts, stops = bounds[:-1], bounds[1:]
        self._extend(
            code_points, scores, pieces, starts, stops, np.zeros(len(runs)), starts * 0
        )
        while (active := starts + 1 < stops).any():
            starts, stops = starts[active] + 1, stops[active]
            prev_state = scores[starts - 1], pieces[starts - 1]
            self._extend(code_points, scores, pieces, starts, stops, *prev_state)

        path = np.full(len(code_points), -1)
        run_starts, ends = bounds[:-1], bounds[1:] - 1
        while len(ends):
            path[ends] = pieces[ends]
            ends = ends - self._lengths[pieces[ends]]
            run_starts, ends = run_starts[ends >= run_starts], ends[ends >= run_starts]
        return path

    def _extend(
        self,
        code_points: np.ndarray,
        scores: np.ndarray,
        pieces: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        prev_scores: np.ndarray,
        prev_nodes: np.ndarray,
    ) -> None:
        """Score all pieces from one start offset per run, and update the best path to each end."""
        runs = np.arange(len(starts))
        ends = starts
        nodes = self._roots[code_points[starts]]
        while len(runs):
            new_scores = prev_scores[runs] + self._weights[nodes]
            improved = np.flatnonzero(new_scores > scores[ends])
            if self._may_follow:
                improved = improved[
                    self._allowed(prev_nodes[runs[improved]], nodes[improved])
                ]
            scores[ends[improved]], pieces[ends[improved]] = (
                new_scores[improved],
                nodes[improved],
            )

            ends = ends + 1
            edges = self._edges.get_indexer(
                nodes << _CODE_POINT_BITS | code_points.take(ends, mode="clip")
            )
            active = np.flatnonzero((edges >= 0) & (ends < stops[runs]))
            runs = runs[active]
            ends = ends[active]
            nodes = edges[active] + self._first_longer

    def _allowed(self, prev_nodes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Evaluate `can_follow` for node pairs, caching the latest pair and result in each slot."""
        pair_keys = prev_nodes * len(self.nodes) + nodes
        cached = self._verdicts[pair_keys % _PAIR_CACHE_SIZE]
        misses = np.flatnonzero(cached >> 1 != pair_keys)
        if len(misses):
            keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            pairs = zip(*(part.tolist() for part in np.divmod(keys, len(self.nodes))))
            entries = keys << 1 | [
                self._may_follow(self.nodes[a], self.nodes[b]) for a, b in pairs
            ]
            self._verdicts[keys % _PAIR_CACHE_SIZE] = entries
            cached[misses] = entries[inverse]
        return cached & 1 == 1
