"""Brute-force reference implementations of the model computations, written directly from their definitions."""

import math
from itertools import combinations

import numpy as np

from netsift.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def feature_values(row: dict) -> dict[str, float]:
    """Return the unscaled model features of a valid row, omitting one-hot indicators that are 0."""
    return {
        **{name: float(row[name]) for name in NUMERIC_FEATURES},
        **{
            f"{name}_{row[name]}": 1.0
            for name in CATEGORICAL_FEATURES
            if row[name] is not None
        },
        "bytes_ratio": (row["src_bytes"] + 1) / (row["dst_bytes"] + 1),
        "error_rate_combined": row["serror_rate"] + row["rerror_rate"],
        "srv_ratio": (row["count"] + 1) / (row["srv_count"] + 1),
        "host_srv_ratio": (row["dst_host_count"] + 1) / (row["dst_host_srv_count"] + 1),
        "log_src_bytes": math.log(1 + row["src_bytes"]),
        "log_dst_bytes": math.log(1 + row["dst_bytes"]),
    }


def feature_matrix(rows: list[dict], feature_names: list[str]) -> np.ndarray:
    return np.array(
        [
            [values.get(name, 0.0) for name in feature_names]
            for values in map(feature_values, rows)
        ]
    )


def standardize(matrix: np.ndarray, training_matrix: np.ndarray) -> np.ndarray:
    is_constant = np.ptp(training_matrix, axis=0) == 0
    mean = np.where(is_constant, training_matrix[0], training_matrix.mean(axis=0))
    return (matrix - mean) / np.where(is_constant, 1.0, training_matrix.std(axis=0))


def softmax(matrix: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Compute class probabilities. ``coefficients`` has one row per class, with the intercept in the last column."""
    logits = matrix @ coefficients[:, :-1].T + coefficients[:, -1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_objective(
    matrix: np.ndarray, y: np.ndarray, coefficients: np.ndarray
) -> float:
    return (
        -np.log(softmax(matrix, coefficients)[np.arange(len(y)), y]).sum()
        + (coefficients[:, :-1] ** 2).sum() / 2
    )


def fit_logistic_regression(matrix: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the coefficients that minimize :func:`logistic_objective`, using the damped Newton method."""
    x = np.column_stack([matrix, np.ones(len(matrix))])
    n_classes, n_columns = y.max() + 1, x.shape[1]
    is_penalized = np.tile(np.arange(n_columns) < n_columns - 1, n_classes)
    coefficients = np.zeros((n_classes, n_columns))
    for _ in range(100):
        probs = softmax(matrix, coefficients)
        gradient = (
            (probs - np.eye(n_classes)[y]).T @ x
        ).ravel() + is_penalized * coefficients.ravel()
        if abs(gradient).max() < 1e-6:
            return coefficients
        hessian_blocks = [
            [
                (x.T * (probs[:, a] * ((a == b) - probs[:, b]))) @ x
                for b in range(n_classes)
            ]
            for a in range(n_classes)
        ]
        step = np.linalg.solve(
            np.block(hessian_blocks) + np.diag(is_penalized + 1e-8), gradient
        ).reshape(n_classes, n_columns)
        current_loss = logistic_objective(matrix, y, coefficients)
        while (
            not logistic_objective(matrix, y, coefficients - step)
            <= current_loss + 1e-9
        ):
            step /= 2
        coefficients -= step
    raise AssertionError("Newton's method did not converge")


def principal_components(standardized: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two sign-normalized principal components and their explained variance ratios."""
    _, singular_values, components = np.linalg.svd(standardized, full_matrices=False)
    signed_components = [
        component * np.sign(component[abs(component).round(12).argmax()])
        for component in components[:2]
    ]
    return (
        np.array(signed_components),
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )


def expected_tree_probabilities(
    nodes: list[dict], x: np.ndarray, known_features: set[int], node_index: int = 0
) -> np.ndarray:
    """Return a tree's expected class probabilities, conditioned only on the ``known_features`` of ``x``."""
    node = nodes[node_index]
    total_weight = sum(node["class_weights"])
    if node["feature_pos"] < 0:
        return np.array(node["class_weights"]) / total_weight
    left = node["left_child"]
    right = node["right_child"]
    if node["feature_pos"] in known_features:
        return expected_tree_probabilities(
            nodes,
            x,
            known_features,
            left if x[node["feature_pos"]] <= node["threshold"] else right,
        )
    return sum(
        expected_tree_probabilities(nodes, x, known_features, child)
        * sum(nodes[child]["class_weights"])
        / total_weight
        for child in (left, right)
    )


def forest_probabilities(trees: list[list[dict]], x: np.ndarray) -> np.ndarray:
    return np.mean(
        [expected_tree_probabilities(nodes, x, set(range(len(x)))) for nodes in trees],
        axis=0,
    )


def shapley_values(trees: list[list[dict]], x: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values by class and feature, enumerating every subset of each tree's features."""
    values = np.zeros((5, len(x)))
    for nodes in trees:
        features = {node["feature_pos"] for node in nodes} - {-1}
        for feature in features:
            for size in range(len(features)):
                weight = 1 / (len(features) * math.comb(len(features) - 1, size))
                for subset in map(set, combinations(features - {feature}, size)):
                    values[:, feature] += weight * (
                        expected_tree_probabilities(nodes, x, subset | {feature})
                        - expected_tree_probabilities(nodes, x, subset)
                    )
    return values / len(trees)
