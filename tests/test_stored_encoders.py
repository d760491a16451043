"""Test truncated SVD against NumPy, and saved pipelines applied without their training data."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foldwise.models import chain as steps
from foldwise.models import subspace
from foldwise.models.chain import (
    FeatureAssembler,
    TransformPipeline,
    PcaProjector,
    IndicatorEncoder,
    TfidfEncoder,
)
from foldwise.models.subspace import compute_truncated_svd
from foldwise.plans.issues.delivery import issue_delivery_scoring
from foldwise.plans.issues.ingest import issue_csv_ingest
from foldwise.plans.issues.topics import issue_latent_topics
from foldwise.runtime import create_small_dataframe
from foldwise.sources.model_store import ModelStore
from tests.made_up import ISSUES
from tests.support import read_csv, to_pandas

LABELLED_IDS = [
    row[0] for row in ISSUES if all(n is not None and n >= 0 for n in row[5:8])
]


def fit_svd_components(spark, matrix, k, **options):
    entries = [(int(i), f"t{j:04}", matrix[i, j]) for i, j in np.argwhere(matrix)]
    df = create_small_dataframe(spark, entries, "id BIGINT, term STRING, weight DOUBLE")
    svd = compute_truncated_svd(df, k, **options)
    return (
        np.array([row.loadings for row in sorted(svd.table.collect())]),
        svd.singular_values,
    )


def test_svd_recovers_flat_spectrum_with_many_duplicate_rows(spark):
    rng = np.random.default_rng(0)
    matrix = rng.random((600, 150)) * (rng.random((600, 150)) < 0.05)
    matrix[400:] = matrix[0]
    loadings, singular_values = fit_svd_components(spark, matrix, 5, n_spare=20)
    assert loadings.T @ loadings == approx(np.eye(5), abs=1e-9)
    assert singular_values == approx(np.linalg.norm(matrix @ loadings, axis=0))
    assert singular_values == approx(np.linalg.svd(matrix)[1][:5], rel=0.005)


def test_svd_component_count_is_capped_at_matrix_rank(spark):
    matrix = np.array(
        [[1.0, 2, 0, 0], [2, 4, 0, 0], [0, 0, 1e-3, 1e-3], [1, 2, 1e-3, 1e-3]]
    )
    loadings, singular_values = fit_svd_components(spark, matrix, 20)
    assert singular_values == approx(np.linalg.svd(matrix)[1][:2])
    assert loadings.T @ loadings == approx(np.eye(2), abs=1e-7)
    assert [len(array) for array in fit_svd_components(spark, 0 * matrix, 20)] == [0, 0]


def test_empty_input_returns_no_topics_and_fails_scoring(spark, empty):
    assert issue_latent_topics(spark, empty).collect() == []
    with pytest.raises(ValueError, match="no training issues"):
        issue_delivery_scoring(spark, empty)


def test_loaded_pipeline_matches_fitted_pipeline(spark, output):
    schema = "id BIGINT, note STRING, code INT, size DOUBLE"
    rows = [(1, "red fox", 1, 2.0), (2, "red hen", 2, None), (3, "old red fox", 3, 1.0)]
    training_df = create_small_dataframe(spark, [*rows, (4, None, 3, 0.5)], schema)
    pipeline = TransformPipeline.fit(
        training_df,
        partial(TfidfEncoder.fit, texts=["note"]),
        partial(IndicatorEncoder.fit, columns=["code"]),
        partial(PcaProjector.fit, vector="code", n_components=2),
        lambda _: FeatureAssembler(["size", "code"]),
    )
    store = ModelStore(spark, output)
    store.save(FeatureAssembler(["size"]))
    store.save(pipeline)
    test_df = create_small_dataframe(
        spark, [(8, "Fox fox new hen", 9, None), (9, "", None, 3.0)], schema
    )
    actual = sorted(store.load()(test_df).collect())
    assert actual == sorted(pipeline(test_df).collect())
    assert [row.terms for row in actual] == [["fox", "hen"], []]
    assert [row.features[0] for row in actual] == [0, 3] and len(
        actual[0].features
    ) == 3


def test_model_store_accepts_only_package_dataclasses(spark, output):
    store = ModelStore(spark, output)
    with pytest.raises(TypeError):
        store.save(TransformPipeline([lambda df: df]))
    with pytest.raises(ValueError, match="holds no model"):
        store.load()
    forged_payload = {"module": "runtime", "class": "ThreadPoolExecutor", "with": {}}
    Path(output, "_notes").mkdir(parents=True)
    Path(output, "_notes", "0.json").write_text(json.dumps({"fitted": forged_payload}))
    with pytest.raises(TypeError, match="cannot hold"):
        store.load()


@pytest.mark.parametrize("n_common", [12, 9])
def test_svd_joins_only_rare_terms_to_loadings(spark, monkeypatch, n_common):
    rng = np.random.default_rng(1)
    join_row_counts = [0]
    original_lookup = subspace.lookup
    matrix = rng.random((80, 12)) * (rng.random((80, 12)) < 0.2)

    def spy_lookup(entries_df, *args):
        join_row_counts.append(entries_df.count())
        return original_lookup(entries_df, *args)

    monkeypatch.setattr(subspace, "COMMON_TERMS", n_common)
    monkeypatch.setattr(subspace, "lookup", spy_lookup)
    loadings, singular_values = fit_svd_components(spark, matrix, 3, n_spare=9)
    assert singular_values == approx(np.linalg.svd(matrix)[1][:3])
    assert singular_values == approx(np.linalg.norm(matrix @ loadings, axis=0))
    assert (
        max(join_row_counts) == np.sort((matrix > 0).sum(axis=0))[: 12 - n_common].sum()
    )


@pytest.mark.parametrize("n_common, n_joined", [(4, 0), (2, 2)])
def test_topic_projection_joins_only_terms_with_smallest_loadings(
    spark, monkeypatch, n_common, n_joined
):
    loadings = [("a", [3, 0]), ("b", [1, 1]), ("c", [0, 2])]
    join_row_counts = []
    original_lookup = steps.lookup
    loadings_df = create_small_dataframe(
        spark, loadings, "term STRING, loadings ARRAY<DOUBLE>"
    )
    documents = [
        (0, ["a", "b", "c"], [1, 10, 100]),
        (1, [], []),
        (2, ["b", "z"], [2, 5]),
    ]
    df = create_small_dataframe(
        spark, documents, "id BIGINT, terms ARRAY<STRING>, weights ARRAY<DOUBLE>"
    )

    def spy_lookup(entries_df, *args):
        join_row_counts.append(entries_df.join(loadings_df, "term").count())
        return original_lookup(entries_df, *args)

    monkeypatch.setattr(steps, "COMMON_TERMS", n_common)
    monkeypatch.setattr(steps, "lookup", spy_lookup)
    actual = sorted(steps.TopicProjector(loadings_df, np.ones(2))(df).collect())
    assert [row.coordinates for row in actual] == [[13, 210], [0, 0], [2, 2]]
    assert sum(join_row_counts) == n_joined
