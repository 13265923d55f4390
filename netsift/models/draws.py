"""Deterministic, key-based random sampling for forests, reproducible across tasks and passes."""

import numpy as np

_MAX_POISSON_COUNT = 20
_KEYS_PER_CHUNK = 2**14


def derive_keys(keys: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Derive uniformly distributed unsigned 64-bit keys using the SplitMix64 mixing function."""
    mixed = (keys + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def bootstrap_weights(row_keys: np.ndarray, tree_key: int, rate: float) -> np.ndarray:
    """Return each row's Poisson bootstrap count for one tree. The mean, ``rate``, must be at most 1."""
    pmf = (
        np.exp(-rate) * np.append(1, rate / np.arange(1, _MAX_POISSON_COUNT)).cumprod()
    )
    cdf_thresholds = (pmf.cumsum() * 2**53).astype(np.int64)
    weights = np.zeros(len(row_keys), np.uint8)
    for start in range(0, len(row_keys), _KEYS_PER_CHUNK):
        keys, counts = (
            array[start : start + _KEYS_PER_CHUNK] for array in (row_keys, weights)
        )
        uniform_draws = (derive_keys(keys, tree_key) >> np.uint64(11)).view(np.int64)
        for threshold in cdf_thresholds[cdf_thresholds <= uniform_draws.max()]:
            counts += (uniform_draws >= threshold).view(np.uint8)
    return weights


def sample_candidate_features(
    node_keys: np.ndarray, n_candidates: int, n_features: int
) -> np.ndarray:
    """Sample ``n_candidates`` distinct features per node with Floyd's algorithm, returning one column per node.

    If ``n_candidates`` is at least ``n_features``, every node gets all features in order.
    """
    if n_candidates >= n_features:
        return np.broadcast_to(
            np.arange(n_features)[:, None], (n_features, len(node_keys))
        )
    upper_bounds = np.arange(n_features - n_candidates, n_features, dtype=np.uint64)[
        :, None
    ]
    candidates = (
        derive_keys(derive_keys(node_keys, 0), upper_bounds)
        % (upper_bounds + np.uint64(1))
    ).astype(np.int64)
    for i in range(1, n_candidates):
        candidates[i, (candidates[:i] == candidates[i]).any(axis=0)] = (
            n_features - n_candidates + i
        )
    return candidates
