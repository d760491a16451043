"""Test whitening against NumPy's eigendecomposition and exact integer arithmetic."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from foldwise.llm import queries
from foldwise.llm.jacobi import compute_eigenpairs, pivoted_cholesky
from foldwise.llm.whitening import fit_whitening, quantise_embeddings, whiten
from foldwise.runtime import create_small_dataframe
from tests.llm.support import with_clashing_columns


def embeddings(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return (
        with_clashing_columns(df)
        .selectExpr("*", "1 AS x", "2 AS whitened")
        .repartition(3)
    )


def whitened(spark, rows, n_components=None):
    vectors = quantise_embeddings(embeddings(spark, rows))
    model = fit_whitening(vectors, n_components)
    return model, whiten(vectors, model).collect()


@settings(deadline=None, max_examples=100)
@given(st.integers(1, 12), st.integers(0, 15), st.integers(0, 1000))
def test_cholesky_factor_is_triangular_and_eigenpairs_match_numpy(n_dims, n_rows, seed):
    rows = np.random.default_rng(seed).integers(-9, 10, (n_rows, n_dims)).astype(float)
    scatter = rows.T @ rows
    rank = np.linalg.matrix_rank(rows) if n_rows else 0
    factor, pivots = pivoted_cholesky(scatter)
    assert factor @ factor.T == approx(scatter, abs=1e-9) and len(pivots) == rank
    assert not np.triu(factor[pivots], 1).any()
    eigenvalues, eigenvectors = compute_eigenpairs(scatter)
    assert eigenvalues == approx(np.linalg.eigvalsh(scatter)[::-1][:rank], abs=1e-9)
    assert eigenvectors.T @ eigenvectors == approx(np.eye(rank), abs=1e-13)
    assert scatter @ eigenvectors == approx(eigenvectors * eigenvalues, abs=1e-9)


def test_small_eigenvalues_stay_accurate_for_ill_conditioned_matrix():
    rows = np.random.default_rng(0).normal(size=(200, 5))
    scales = 10.0 ** np.array([0, 12, -12, 6, -6])
    eigenvalues, _ = compute_eigenpairs((rows * scales).T @ (rows * scales))
    assert eigenvalues.prod() == approx(np.linalg.det(rows.T @ rows), rel=1e-12)


def test_whitening_matches_numpy_on_realistic_embeddings(spark, sample):
    rows = queries.read(spark, sample, "embeddings").orderBy("vec_id").collect()
    x = np.floor(256 * np.array([row.embedding for row in rows])).astype(np.int64)
    distinct = np.unique(x, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((x - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-5:-1
    ]

    result = queries.whitened_embeddings(spark, sample).orderBy("vec_id", "component")
    assert " ".join(dtype for _, dtype in result.dtypes).startswith(
        "bigint int bigint bigint double"
    )
    actual = {
        name: np.reshape(column, (-1, 4))
        for name, column in result.toArrow().to_pydict().items()
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert actual["whitened"] * signs == approx(expected, abs=1e-9)
    assert actual["explained"][7] == approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    deviations = ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert (actual["deviation"].T == deviations).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (actual["component"] == [1, 2, 3, 4]).all()
    assert actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


def test_drops_invalid_vectors_and_deduplicates_before_fitting(spark):
    points = np.random.default_rng(1).normal(size=(30, 3)).tolist()
    rows = [*enumerate(points), (40, [1.0, 0.0, 0.0]), (41, [0.0] * 3)]
    edge_cases = [
        (50, None),
        (51, [1.0, None, 2.0]),
        (52, [math.nan] * 3),
        (53, [0.0, -math.inf, 0.0]),
    ]
    edge_cases += [(None, points[0]), *[rows[0]] * 100, (60, [1.001]), (61, [])]
    (baseline_model, _), (model, actual) = whitened(spark, rows), whitened(
        spark, rows + edge_cases
    )
    assert model.centre == baseline_model.centre and model.centre.n == 32
    assert model.components == approx(baseline_model.components)
    assert len(actual) == 32 + 103
    by_id = {row.vec_id: row[1:] for row in actual}
    assert (by_id[None], by_id[60], by_id[61]) == (by_id[0], by_id[40], by_id[41])
    matrix = np.array([by_id[vec_id][0] for vec_id, _ in rows])
    assert np.cov(matrix.T, bias=True) == approx(np.eye(3), abs=1e-12)


def test_large_mean_does_not_lose_precision(spark):
    points = np.random.default_rng(2).integers(-5, 5, (40, 3))
    original, shifted = (
        list(enumerate((points + shift).tolist())) for shift in (0.0, 2.0**50)
    )
    assert (
        sorted(whitened(spark, shifted)[1])[0].deviation
        == sorted(whitened(spark, original)[1])[0][2]
    )
    assert whitened(spark, shifted)[0].variances == approx(
        whitened(spark, original)[0].variances, 1e-13
    )


def test_deviation_is_null_on_int64_overflow(spark):
    _, actual = whitened(spark, [(1, [-1e300]), (2, [0.0]), (3, [1e300])])
    assert [row.deviation for row in sorted(actual)] == [None, 1, None]
    assert [row.whitened[0] for row in sorted(actual)] == approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )


def test_drops_zero_variance_components_and_handles_repeated_eigenvalues(spark):
    square = [[1.0, 0.0, 7.0], [-1.0, 0.0, 7.0], [0.0, 1.0, 7.0], [0.0, -1.0, 7.0]]
    model, actual = whitened(spark, list(enumerate(square)), 4)
    assert list(model.explained) == approx([0.5, 0.5]) and model.identity_error < 1e-12
    assert [np.hypot(*row.whitened) for row in actual] == approx([2**0.5] * 4)
    assert whitened(spark, [(1, [0.5, 2.0]), (1, [0.5, 2.0])])[1] == [(1, [], 0)] * 2
    assert whitened(spark, [])[1] == whitened(spark, [(1, None)])[1] == []


def test_saved_model_projects_new_embeddings_into_same_space(spark, tmp_path, output):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(30, 5)).tolist()))
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    embeddings(spark, rows[:2]).write.parquet(f"{tmp_path}/later")
    initial_df = queries.whitened_embeddings(
        spark, str(tmp_path), output, n_components=3, scale=10
    )
    inference_inputs = {"embeddings": f"{tmp_path}/later", "whitening_model": output}
    actual_df = queries.whitened_embeddings(spark, inference_inputs)
    assert sorted(actual_df.collect()) == sorted(initial_df.collect())[:6]


def test_sums_are_exact_beyond_int64_and_zero_padded_duplicates_count_once(spark):
    rows = [[2**63 - 1 - n, -(2**63) + 3 * n, n] for n in range(50)] + [
        [7],
        [7, 0],
        [7, 0, 0],
    ]
    vectors = create_small_dataframe(
        spark, enumerate(rows), "vec_id BIGINT, x ARRAY<BIGINT>"
    )
    centre = fit_whitening(vectors.repartition(3)).centre
    assert (centre.n, centre.sums) == (
        51,
        tuple(map(sum, zip(*rows[:50], rows[-1], strict=True))),
    )
