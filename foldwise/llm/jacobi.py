"""Eigendecomposition of a scatter matrix via its Cholesky factor (Veselic and Hari 1989).

With the scatter matrix factored as L L^T, plane rotations of L's columns preserve the product. Once
the columns are orthogonal, their squared norms are the eigenvalues and their directions are the
eigenvectors. Pivoting reveals the rank and grades the columns by magnitude, so few sweeps are
needed and small eigenvalues retain their relative accuracy in the presence of large ones.
"""

import numpy as np

MAX_SWEEPS = 60
_EPSILON = np.finfo(float).eps


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the Cholesky factor, of shape (n, rank), and the pivot rows that make it triangular.

    A dimension is skipped once its residual is within rounding error relative to its own variance.
    """
    factor, pivots = np.zeros(scatter.shape), []
    residual = scatter.diagonal().copy()
    tolerance = 64 * len(scatter) * _EPSILON * residual
    while (residual > tolerance).any():
        pivot = int(np.where(residual > tolerance, residual, 0).argmax())
        rank = len(pivots)
        column = (
            scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        ) / residual[pivot] ** 0.5
        column[pivots] = 0
        factor[:, rank] = column
        pivots.append(pivot)
        residual -= column**2
        residual[pivot] = 0
    return factor[:, : len(pivots)], pivots


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Orthogonalise the factor's columns using one-sided Jacobi rotations.

    Columns are paired in round-robin order, so each step rotates disjoint pairs at once.
    """
    rank = factor.shape[1]
    columns = np.ascontiguousarray(np.pad(factor.T, ((0, rank % 2), (0, 0))))
    order = np.arange(len(columns))
    tolerance = len(factor) * _EPSILON
    for _ in range(MAX_SWEEPS):
        n_rotated = 0
        for _ in range(len(order) - 1):
            pair_indices = np.column_stack([order, order[::-1]])[: len(order) // 2]
            pairs = columns[pair_indices]
            a, b = pairs[:, 0], pairs[:, 1]
            aa = np.vecdot(a, a)
            bb = np.vecdot(b, b)
            ab = np.vecdot(a, b)
            to_rotate = np.flatnonzero(np.abs(ab) > tolerance * np.sqrt(aa * bb))
            cotangent = (bb - aa)[to_rotate] / (2 * ab[to_rotate])
            tangent = np.copysign(
                1 / (np.abs(cotangent) + np.hypot(1, cotangent)), cotangent
            )
            cosine = 1 / np.hypot(1, tangent)
            rotations = np.column_stack(
                [cosine, -cosine * tangent, cosine * tangent, cosine]
            )
            columns[pair_indices[to_rotate]] = (
                rotations.reshape(-1, 2, 2) @ pairs[to_rotate]
            )
            n_rotated += len(to_rotate)
            order = np.append(order[0], np.roll(order[1:], 1))
        if not n_rotated:
            return columns[:rank].T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def compute_eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Equal eigenvalues stay in pivot order.
    """
    columns = orthogonalise_columns(pivoted_cholesky(scatter)[0])
    values = (columns**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], columns[:, order] / np.sqrt(values[order])
    signs = [np.sign(vector[np.abs(vector).round(9).argmax()]) for vector in vectors.T]
    return values, vectors * signs
