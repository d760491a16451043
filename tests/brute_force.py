"""Brute-force reference implementations of the learning algorithms, for small arrays."""

import numpy as np


def fit_greedy_tree(
    features, targets, weights, max_depth, leaf_value=None, use_entropy=False
):
    """Fit a tree by exhaustive split search and return its fitted values (leaf means by default)."""
    fitted = np.zeros(len(targets))

    def score_node(rows):
        target_sum = weights[rows] @ targets[rows]
        total_weight = weights[rows].sum()
        if use_entropy:
            return sum(
                mass * np.log(mass / total_weight)
                for mass in (target_sum, total_weight - target_sum)
                if mass
            )
        return target_sum**2 / total_weight

    def grow(rows, remaining_depth):
        splits = [
            (rows[column <= threshold], rows[column > threshold])
            for column in features[rows].T
            for threshold in np.unique(column)[:-1]
            if remaining_depth
        ]
        gains = [
            round(score_node(left) + score_node(right) - score_node(rows), 10)
            for left, right in splits
        ]
        if gains and max(gains) > 0:
            for child_rows in splits[np.argmax(gains)]:
                grow(child_rows, remaining_depth - 1)
        elif leaf_value:
            fitted[rows] = leaf_value(rows)
        else:
            fitted[rows] = np.average(targets[rows], weights=weights[rows])

    grow(np.arange(len(targets)), max_depth)
    return fitted


def fit_adaboost(features, targets, max_depth, max_estimators):
    """Fit AdaBoost.R2 with greedy trees and return the fitted values and number of trees kept."""
    weights = np.ones(len(targets))
    tree_predictions = []
    tree_weights = []
    for _ in range(max_estimators):
        predictions = fit_greedy_tree(features, targets, weights, max_depth)
        losses = np.abs(predictions - targets) / np.abs(predictions - targets).max()
        loss = np.average(losses, weights=weights)
        if loss >= 0.5:
            break
        weights = weights * (loss / (1 - loss)) ** (1 - losses)
        weights /= weights.mean()
        tree_predictions.append(predictions)
        tree_weights.append(np.log((1 - loss) / loss))
    medians = [
        min(
            value
            for value in row
            if np.dot(tree_weights, row <= value) >= sum(tree_weights) / 2
        )
        for row in np.transpose(tree_predictions)
    ]
    return medians, len(tree_predictions)


def fit_elastic_net(features, labels, l1=0.0, l2=0.0):
    """Fit regularised least squares and return a predictor. Uses coordinate descent for L1."""
    means, n_rows = features.mean(axis=0), len(labels)
    centred = features - means
    targets = labels - labels.mean()
    ridge_rows = np.sqrt(l2 * n_rows) * np.eye(len(means))
    weights = np.linalg.lstsq(
        np.vstack([centred, ridge_rows]), np.r_[targets, 0 * means], 1e-10
    )[0]
    for _ in range(200 if l1 else 0):
        for j in np.flatnonzero(centred.any(axis=0)):
            column = centred[:, j]
            covariance = (
                column @ (targets - centred @ weights + column * weights[j]) / n_rows
            )
            weights[j] = (
                np.sign(covariance)
                * max(abs(covariance) - l1, 0)
                * n_rows
                / (column @ column)
            )
    return lambda samples: labels.mean() + (samples - means) @ weights


def minimise_logistic_loss(features, labels, c, penalty, n_steps=30_000):
    """Return the regularised logistic objective and its minimum, found by proximal gradient."""
    signed_features = (2 * labels - 1)[:, None] * np.column_stack(
        [np.ones(len(labels)), features]
    )
    l1, l2 = (
        np.r_[0, np.full(features.shape[1], penalty == name)] for name in ("l1", "l2")
    )

    def objective(w):
        return (
            c * np.logaddexp(0, -signed_features @ w).sum()
            + l1 @ np.abs(w)
            + l2 @ w**2 / 2
        )

    step_size = 1 / (c * np.linalg.norm(signed_features, 2) ** 2 / 4 + 1)
    weights = lookahead = np.zeros(signed_features.shape[1])
    for iteration in range(n_steps):
        error_probs = np.exp(-np.logaddexp(0, signed_features @ lookahead))
        updated = lookahead - step_size * (
            l2 * lookahead - c * error_probs @ signed_features
        )
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return objective, objective(weights)


def solve_svm_dual(gram, labels, costs, n_steps=200_000):
    """Solve the exact SVM dual and return the signed coefficients, intercept and dual objective.

    The dual objective is a lower bound on the primal hinge-loss objective.
    """
    signs = 2.0 * labels - 1
    lower = np.minimum(signs * costs, 0)
    upper = np.maximum(signs * costs, 0)
    dual_coefs = np.zeros(len(signs))
    gradient = signs.copy()
    for _ in range(n_steps):
        i = np.where(dual_coefs < upper, gradient, -np.inf).argmax()
        violations = np.where(dual_coefs > lower, gradient[i] - gradient, 0).clip(0)
        if violations.max() < 1e-3:
            break
        curvatures = (gram[i, i] + gram.diagonal() - 2 * gram[i]).clip(1e-12)
        j = (violations**2 / curvatures).argmax()
        step = min(
            violations[j] / curvatures[j],
            upper[i] - dual_coefs[i],
            dual_coefs[j] - lower[j],
        )
        dual_coefs[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])
    return (
        dual_coefs,
        gradient[i],
        dual_coefs @ signs - dual_coefs @ gram @ dual_coefs / 2,
    )


def fit_isotonic(values, weights):
    """Fit isotonic regression using the max-min formula."""
    cum_sums = np.r_[0, np.cumsum(values * weights)]
    cum_weights = np.r_[0, np.cumsum(weights)]
    return [
        max(
            (
                (cum_sums[k + 1 :] - cum_sums[a])
                / (cum_weights[k + 1 :] - cum_weights[a])
            ).min()
            for a in range(k + 1)
        )
        for k in range(len(values))
    ]
