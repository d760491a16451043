"""Test sparse vector operations against dense equivalents, and models with sparse features."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from foldwise.functions import sparse
from foldwise.models import sparse_logistic
from foldwise.models.least_squares import ConvergenceWarning
from foldwise.models.margins import sigmoid
from foldwise.models.sparse_logistic import SparseLogistic
from foldwise.models.sums import sum_batches
from foldwise.plans.issues.attention import issue_viewed_classifier
from foldwise.plans.passengers import features
from foldwise.plans.passengers.hashed import passenger_hashed_classifier
from foldwise.runtime import create_small_dataframe
from tests.made_up import PASSENGERS, TRUE_COUNTS, TRUE_SURVIVAL
from tests.support import read_csv, read_report, to_pandas, write_tables


def to_dense(vector):
    assert vector["slots"] == sorted(set(vector["slots"])) and 0 not in vector["values"]
    return np.bincount(np.array(vector["slots"], int), vector["values"], vector["size"])


def test_sparse_sum_concatenation_and_normalisation_match_dense(spark):
    rng = np.random.default_rng(0)
    rows = [
        (
            n,
            *(list(rng.integers(-2, 3, n % 9) + shift) for shift in (2, 0.0)),
            [n % 2, None],
        )
        for n in range(60)
    ]
    df = create_small_dataframe(
        spark, rows, "n INT, s ARRAY<INT>, v ARRAY<DOUBLE>, d ARRAY<DOUBLE>"
    )
    block = sparse.from_entries("s", "v", 5)
    concatenated = sparse.concatenate(block, sparse.from_dense("d"), block)
    actual = sorted(
        df.select("n", concatenated, sparse.unit_length(concatenated)).collect()
    )
    for (n, slots, values, _), (_, vector, normalised) in zip(
        rows, actual, strict=True
    ):
        dense_block = np.bincount(np.array(slots, int), values, 5)
        expected = np.r_[dense_block, n % 2, 0, dense_block]
        assert list(to_dense(vector)) == list(expected)
        assert to_dense(normalised) == approx(
            expected / (np.linalg.norm(expected) or 1)
        )


def minimise_with_newton(matrix, labels, c):
    design = np.column_stack([np.ones(len(labels)), matrix])
    indices = np.arange(matrix.shape[1] + 1)
    weights = np.zeros(len(indices))
    penalty = np.diag((indices > 0) * 1.0)
    for _ in range(40):
        p1 = sigmoid(design @ weights)
        hessian = c * (design.T * (p1 * (1 - p1))) @ design + penalty
        weights -= np.linalg.solve(
            hessian, c * (p1 - labels) @ design + penalty @ weights
        )
    losses = np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
    return c * losses.sum() + weights @ penalty @ weights / 2


@pytest.mark.parametrize("width", [1 << 20, 16])
def test_hashed_classifier_converges_to_optimum(spark, built, output, width):
    pdf = to_pandas(
        passenger_hashed_classifier(spark, built, output, width=width), "passenger_id"
    )
    entries = (
        pdf.explode(["slots", "slot_values", "slot_weights"]).dropna().infer_objects()
    )
    matrix = (
        entries.pivot(columns="slots", values="slot_values")
        .reindex(pdf.index)
        .fillna(0)
    )
    hashed_pdf = (
        features.passenger_hashed_features(spark, built, width=width)
        .toArrow()
        .to_pandas()
    )
    unscaled = hashed_pdf.pivot_table("slot_value", "passenger_id", "slot").fillna(0)
    normalised = unscaled.div(np.linalg.norm(unscaled, axis=1), axis=0).fillna(0)
    assert matrix.to_numpy() == approx(normalised.to_numpy())
    splits = to_pandas(
        features.passenger_feature_sets(spark, built), "passenger_id"
    ).split
    assert pdf.split.to_dict() == splits.to_dict()

    weights_by_slot = entries.groupby("slots").slot_weights
    is_train = pdf.split == "train"
    weights = weights_by_slot.first()
    labels = pd.Series(TRUE_SURVIVAL)
    assert (
        weights_by_slot.nunique().max() == 1
        and not weights[~matrix[is_train].any()].any()
    )
    scores = pdf.intercept + matrix @ weights
    assert list(pdf.p1) == approx(list(sigmoid(scores)))
    losses = np.logaddexp(0, (1 - 2 * labels) * scores)[is_train]
    objective = 1000 * losses.sum() + weights @ weights / 2
    optimum = minimise_with_newton(
        matrix[is_train].to_numpy(), labels[is_train].to_numpy(), 1000
    )
    assert (
        list(pdf.objective.unique()) == approx([objective])
        and objective < 1.002 * optimum
    )

    assert (pdf.prediction == labels)[~is_train].mean() > 0.85
    assert (
        read_report(output, "validation_metrics")
        .set_index("metric")
        .gain_percent.accuracy
        > 20
    )
    csv_rows = read_csv(f"{output}/predictions", ["PassengerId", "Survived"])
    assert {int(key): int(n) for key, n in csv_rows} == dict(
        pdf.prediction[pdf.split == "test"]
    )


def test_converges_quickly_with_few_frequent_and_many_rare_features(spark, recwarn):
    names = F.expr("array('age', 'fare', 'class=' || id % 3, 'ticket=' || id % 1500)")
    values = F.expr("array(20D + id % 50, 5D + id % 7 * 40, 1D, 1D)")
    vector = sparse.unit_length(sparse.hash_features(names, values, 1 << 20)).alias(
        "features"
    )
    label = F.expr("int(pmod(hash(id), 10) < 2 + 3 * (id % 3)) AS label")
    df = spark.range(4000).select(vector, label)
    SparseLogistic(1000, max_passes=25).fit(df)
    assert not [
        warning for warning in recwarn if warning.category is ConvergenceWarning
    ]
    with pytest.warns(ConvergenceWarning):
        SparseLogistic(1000, max_passes=1).fit(df)


def test_single_class_or_empty_input_returns_no_predictions(spark, tmp_path, empty):
    survivors_dir = write_tables(
        tmp_path, passengers=[row for row in PASSENGERS if row[1] != 0]
    )
    assert passenger_hashed_classifier(spark, survivors_dir).collect() == []
    assert passenger_hashed_classifier(spark, empty).collect() == []
    assert issue_viewed_classifier(spark, empty).collect() == []


def test_zero_vectors_predict_prior_and_slot_limit_is_enforced(spark, monkeypatch):
    def make_df(values):
        vector = sparse.from_dense(F.lit(values)).alias("features")
        return spark.range(4).select(vector, F.expr("int(id > 0) AS label"))

    model = SparseLogistic().fit(make_df([0.0, 0.0]))
    assert [row.p1 for row in model(make_df([0.0, 5.0])).collect()] == approx(
        [0.75] * 4, abs=1e-3
    )
    monkeypatch.setattr(sparse_logistic, "MAX_USED_SLOTS", 1)
    with pytest.raises(ValueError, match="more than 1 slots"):
        SparseLogistic().fit(make_df([1.0, 2.0]))


def test_text_and_categorical_features_predict_viewed_issues(spark, built, output):
    pdf = to_pandas(issue_viewed_classifier(spark, built, output, c=10), "issue_id")
    is_viewed = pd.Series({key: views > 0 for key, (*_, views) in TRUE_COUNTS.items()})
    is_unseen = pdf.split != "train"
    assert set(pdf.split) == {"train", "held_out", "test"}
    assert (pdf.prediction != is_viewed)[is_unseen].mean() < 0.8 * (
        1 - is_viewed[is_unseen].mean()
    )
    reported_accuracy = (
        read_report(output, "held_out_metrics").set_index("metric").score.accuracy
    )
    assert reported_accuracy == approx(
        (pdf.prediction == is_viewed)[pdf.split == "held_out"].mean()
    )


def test_sum_batches_merges_partial_sums_before_collecting(spark, monkeypatch):
    df = spark.range(60, numPartitions=6)
    pattern = np.arange(100_000) % 5.0
    collected = []
    pattern[:40_000], original_to_arrow = 0, type(df).toArrow

    def spy_to_arrow(input_df):
        collected.append(original_to_arrow(input_df))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    actual = sum_batches(df, lambda batch: len(batch) * pattern, len(pattern), 6)
    np.testing.assert_array_equal(actual, 60 * pattern)
    assert sum(table.nbytes for table in collected) < 1.2 * pattern.nbytes
