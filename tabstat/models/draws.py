"""Deterministic random draws, derived by hashing the row, tree or node so that any task can reproduce them."""

import math

import numpy as np

# The Poisson(1) CDF, scaled to 32 bits.
_POISSON_THRESHOLDS = (
    2**32 * np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
).astype(np.uint64)


def _splitmix64(state: np.ndarray | int, value: np.ndarray | int) -> np.ndarray:
    """Apply one SplitMix64 step with the published constants. One of the arguments is expected to be an array."""
    state, value = (np.atleast_1d(arg).astype(np.uint64) for arg in (state, value))
    mixed = state + (value + 1) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def _scale_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(limit) >> 32).view(np.int64)


def draw_exponentials(key_hashes: np.ndarray, stream: int) -> np.ndarray:
    """Draw a positive standard exponential variate for each key hash. Different streams are independent."""
    return -np.log(((_splitmix64(key_hashes, stream) >> 12) + 0.5) / 2**52)


def draw_bootstrap_counts(key_hashes: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
    """Draw each row's Poisson(1) bootstrap count for a tree from its key hash (Oza and Russell 2001)."""
    random_bits = _splitmix64(key_hashes, tree_ids) >> 32
    # Comparing against the first few thresholds is much faster than a binary search and resolves 98% of draws.
    counts = sum(
        (random_bits >= threshold).view(np.int8)
        for threshold in _POISSON_THRESHOLDS[:4]
    )
    in_tail = counts == 4
    counts[in_tail] = np.searchsorted(
        _POISSON_THRESHOLDS, random_bits[in_tail], "right"
    )
    return counts


def draw_candidate_features(
    seed: int,
    tree_ids: np.ndarray,
    node_ids: np.ndarray,
    attempts: np.ndarray | int,
    n_features: int,
    n_candidates: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample ``n_candidates`` distinct features per node with Floyd's algorithm, each with a tie-breaking priority."""
    node_hashes = _splitmix64(
        _splitmix64(_splitmix64(seed, tree_ids), node_ids), attempts
    )
    candidates = np.repeat(
        np.arange(n_features - n_candidates, n_features)[:, None],
        len(node_hashes),
        axis=1,
    )
    for i in range(n_candidates if n_candidates < n_features else 0):
        sampled = _scale_to_range(
            _splitmix64(node_hashes, i), n_features - n_candidates + i + 1
        )
        candidates[i] = np.where(
            (candidates[:i] == sampled).any(axis=0), candidates[i], sampled
        )
    return (
        candidates,
        (np.arange(n_candidates)[:, None] + _scale_to_range(node_hashes, n_candidates))
        % n_candidates,
    )
