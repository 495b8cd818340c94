"""Segment words into vocabulary pieces with a Viterbi search, vectorised over words of equal length.

At each position, the hashes of all substrings ending there are looked up in the sorted piece keys. A vectorised argmax
selects each word's best final piece and stores it as the backpointer.

For a unigram model, the highest-scoring path is the result. A BPE model defines its result by merge order instead. That
result is the only path on which every adjacent pair, when re-merged from its characters, yields the same two pieces.
For BPE the search therefore allows only those transitions, and reproduces the model's ids exactly.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from tabstat.llm.arrays import HASH_MULTIPLIER, find_run_offsets

# Sentinel ids for a character that no piece covers, and for a non-final character of a piece.
UNKNOWN, INSIDE = -1, -2

# SentencePiece scores an unknown character this much below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_CHAR_BATCH_SIZE = 2**16
_STEP_CACHE_BITS = 21


def _compute_piece_key(piece: str) -> int:
    key = 1
    for char in piece:
        key = ((key ^ key >> 32) + ord(char)) * int(HASH_MULTIPLIER) % 2**64
    return key


class PieceLattice:
    """A Viterbi segmenter over ``pieces``, which maps each id to a piece and its score."""

    def __init__(self, pieces: Mapping[int, tuple[str, float]], by_merges: bool):
        keys = np.array(
            [_compute_piece_key(piece) for piece, _ in pieces.values()], np.uint64
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ids = np.array(list(pieces), np.int32)[order]
        self._longest = max(len(piece) for piece, _ in pieces.values())
        self._spellings = {UNKNOWN: ""} | {
            piece_id: piece for piece_id, (piece, _) in pieces.items()
        }
        self._priorities = dict(pieces.values())
        # The extra trailing entry holds the score for UNKNOWN (index -1).
        self._scores = np.full(
            max(pieces) + 2, min(self._priorities.values()) - UNKNOWN_PENALTY
        )
        self._scores[list(pieces)] = list(self._priorities.values())
        self._known_steps = (
            np.full(2**_STEP_CACHE_BITS, -1, np.int64) if by_merges else None
        )

    def segment(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece id ending at each code point, or UNKNOWN or INSIDE. ``offsets`` delimits the words."""
        piece_ids = np.empty(len(chars), np.int32)
        lengths = np.diff(offsets)
        order = np.argsort(lengths)
        for run_start, run_end in pairwise(find_run_offsets(lengths[order])):
            length = lengths[order[run_start]]
            batch_size = _CHAR_BATCH_SIZE // (length + 1) + 1
            for start in range(run_start, run_end, batch_size):
                positions = offsets[
                    order[start : min(start + batch_size, run_end)], None
                ] + np.arange(length)
                piece_ids[positions] = self._best_paths(
                    chars[positions].astype(np.uint64)
                )
        return piece_ids

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        n_words, length = words.shape
        rows = np.arange(n_words)
        best_scores = np.zeros((n_words, length + 1))
        last_piece = np.full((n_words, length + 1), UNKNOWN, np.int32)
        backpointers = np.zeros((n_words, length + 1), np.int32)
        # Column k holds the hash of the last k characters.
        hashes = np.ones((n_words, self._longest + 1), np.uint64)
        for end in range(1, length + 1):
            max_length = min(end, self._longest)
            prev_hashes = hashes[:, :max_length]
            hashes[:, 1 : max_length + 1] = lookup_keys = (
                (prev_hashes ^ prev_hashes >> 32) + words[:, end - 1, None]
            ) * HASH_MULTIPLIER
            slots = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            allowed = self._keys[slots] == lookup_keys
            candidates = np.where(allowed, self._ids[slots], UNKNOWN)
            starts = np.arange(end - 1, end - 1 - max_length, -1)
            if self._known_steps is not None:
                allowed[allowed] = self._may_follow(
                    last_piece[:, starts][allowed], candidates[allowed]
                )
            allowed[:, 0] |= candidates[:, 0] == UNKNOWN
            path_scores = np.where(
                allowed, best_scores[:, starts] + self._scores[candidates], -np.inf
            )
            best_indices = path_scores.argmax(axis=1)
            best_scores[:, end], last_piece[:, end] = (
                path_scores[rows, best_indices],
                candidates[rows, best_indices],
            )
            backpointers[:, end] = starts[best_indices]

        paths = np.full((n_words, length + 1), INSIDE, np.int32)
        ends = np.full(n_words, length)
        while ends.any():
            paths[rows, ends] = last_piece[rows, ends]
            ends = backpointers[rows, ends]
        return paths[:, 1:]

    def _may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check which transitions BPE allows, using a fixed-size cache of ``2 * transition + is_valid`` entries."""
        n_ids = len(self._scores)
        transitions = (left_ids.astype(np.int64) - UNKNOWN) * n_ids + right_ids
        slots = (
            transitions.view(np.uint64) * HASH_MULTIPLIER >> (64 - _STEP_CACHE_BITS)
        ).view(np.int64)
        entries = self._known_steps[slots]
        misses = np.flatnonzero(entries >> 1 != transitions)
        if len(misses):
            uncached, inverse = np.unique(transitions[misses], return_inverse=True)
            is_valid = np.array(
                [
                    self._stay_apart(transition // n_ids + UNKNOWN, transition % n_ids)
                    for transition in uncached.tolist()
                ]
            )
            self._known_steps[slots[misses]] = entries[misses] = (
                2 * uncached + is_valid
            )[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        left = self._spellings[left_id]
        right = self._spellings[right_id]
        symbols = list(left + right)
        while len(symbols) > 1:
            priorities = [
                self._priorities.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            merge_index = priorities.index(max(priorities))
            if priorities[merge_index] == -math.inf:
                break
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([left, right] if left else [right])
