"""Tests for issue jobs against Python reference implementations and held-out counts and tags."""

import math
import re
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foldwise.models.evolution import GeneticSearch
from foldwise.plans.issues import (
    features,
    formulas,
    profiles,
    sql,
    tree_count,
)
from tests.brute_force import fit_elastic_net
from tests.made_up import ISSUES, TAG_CODES, TRUE_COUNTS
from tests.support import (
    read_csv,
    read_report,
    rms,
    run_sql,
    stopped_at,
    to_pandas,
    write_tables,
)

IDS = [row[0] for row in ISSUES]
IS_LABELLED = np.array(
    [all(n is not None and n >= 0 for n in row[5:8]) for row in ISSUES]
)
TRUE_LOG_COUNTS = np.log1p(
    pd.DataFrame(TRUE_COUNTS, index=["votes", "comments", "views"]).T
)


def relative_holdout_error(log_predictions, target="views") -> float:
    """Return the RMSLE on the test issues relative to that of the best constant prediction."""
    y_true = TRUE_LOG_COUNTS[target][~IS_LABELLED]
    return rms(log_predictions[~IS_LABELLED] - y_true) / y_true.std(ddof=0)


@pytest.fixture(scope="module")
def slots(built):
    entries = run_sql(built, sql.ONE_HOT).to_pandas()
    return (
        entries.pivot_table("feature_value", "issue_id", "feature_name")
        .reindex(IDS)
        .fillna(0)
    )


def test_csv_exports_round_trip(spark, built, output):
    lengths = profiles.issue_text_length_export(spark, built, output).collect()
    exported = read_csv(f"{output}/text_lengths")
    assert sorted(tuple(map(int, row)) for row in exported) == sorted(lengths)
    profiles.issue_zero_baseline(spark, built, output)
    zero_predictions = [
        [str(issue_id), "0", "0", "0"] for issue_id in np.array(IDS)[~IS_LABELLED]
    ]
    assert sorted(read_csv(f"{output}/predictions")) == zero_predictions


def test_tree_count_with_lowest_cv_error_is_used_for_prediction(spark, built, output):
    search = tree_count.issue_tree_count_search
    results = to_pandas(
        search(spark, built, output), "n_trees", "issue_id"
    ).reset_index("n_trees")
    validation = results[results.fold.notna()]
    test = results[results.fold.isna()]
    errors = (
        np.log1p(validation.predicted_views.to_numpy())
        - TRUE_LOG_COUNTS.views[validation.index].to_numpy()
    )
    fold_rmsle = (
        validation.assign(error=errors).groupby(["n_trees", "fold"]).error.agg(rms)
    )
    mean_rmsle = fold_rmsle.groupby("n_trees").mean()
    assert len(validation) == 4 * IS_LABELLED.sum() and set(test.n_trees) == {
        mean_rmsle.idxmin()
    }
    assert list(results.mean_rmsle) == approx(list(mean_rmsle[results.n_trees]))
    assert list(results.is_best) == list(results.n_trees == mean_rmsle.idxmin())
    assert relative_holdout_error(np.log1p(test.predicted_views).reindex(IDS)) < 0.6
    assert len(read_csv(f"{output}/predictions", ["id", "num_views"])) == len(test)
    small_input_dir = write_tables(
        f"{output}/few", issues=ISSUES[:9], tag_codes=TAG_CODES
    )
    assert search(spark, small_input_dir).collect() == []


def test_every_candidate_with_a_finite_error_is_reported(
    spark, built, output, monkeypatch
):
    overflowing_formula = ("exp", ("exp", ("exp", ("exp", 0.6))))
    value_by_formula = {
        0.5: 0.5,
        ("exp", ("exp", ("exp", 0.99))): math.exp(math.exp(math.exp(0.99))),
    }
    monkeypatch.setattr(
        GeneticSearch, "breed", lambda *_: [*value_by_formula, overflowing_formula]
    )
    result_df = formulas.issue_formula_search(spark, built, output, n_generations=1)
    y_true = TRUE_LOG_COUNTS.views[
        to_pandas(result_df.where("split = 'fit'"), "issue_id").index
    ]
    errors = np.array([rms(value - y_true) for value in value_by_formula.values()])
    expected = [errors.mean(), errors.std(), errors.min(), errors.max(), 1]
    report = read_report(output, "generation_errors").set_index("generation")
    assert errors.max() > 1e6 and report.to_numpy() == approx(np.array([expected] * 2))


def test_resumed_search_finds_and_applies_same_formula(spark, built, output, slots):
    expected_formula = (
        formulas.issue_formula_search(spark, built, n_generations=15).first().formula
    )
    with stopped_at("progress", 8):
        formulas.issue_formula_search(spark, built, output, n_generations=15)
    resumed_df = formulas.issue_formula_search(spark, built, output, n_generations=15)
    results = to_pandas(resumed_df, "issue_id")
    assert set(results.formula) == {expected_formula}
    assert (results.split == "held").sum() == math.ceil(2 * IS_LABELLED.sum() / 5)
    assert relative_holdout_error(results.formula_value.clip(0)) < 1

    feature_names = ["days_before", *(f"city_{code}" for code in range(4))]
    feature_names += [
        *(f"source_{code}" for code in (0, 1, 3, 4, 5, 6)),
        *(f"tag_{n}" for n in range(8)),
    ]
    raw = slots.reindex(columns=feature_names, fill_value=0)
    standardised = (
        (raw - raw[IS_LABELLED].mean()) / raw[IS_LABELLED].std(ddof=0)
    ).fillna(0)
    operations = {
        "add": lambda a, b: a + b,
        "mul": lambda a, b: a * b,
        "div": lambda a, b: abs(a / b) if b else 0,
        "diff": lambda a, b: max(a - b, 0),
        "absdiff": lambda a, b: abs(a - b),
        "exp": lambda a: math.exp(a) if a < 709.78 else a,
        "log": lambda a: math.log(max(abs(a), 1)),
        "sin": math.sin,
        "cos": math.cos,
    }
    expected_values = [
        eval(
            expected_formula,
            operations | {f"x{n}": x for n, x in enumerate(row, start=1)},
        )
        for row in standardised.to_numpy()
    ]
    assert list(results.formula_value) == approx(expected_values, abs=1e-6)

    min_errors = read_report(output, "generation_errors").minimum
    assert len(min_errors) == 16
    assert read_report(output, "winner").set_index("split").rmsle["fit"] == approx(
        min_errors.min()
    )


def test_vectors_are_computed_once_per_distinct_days_and_codes(
    spark, built, monkeypatch
):
    features_df = features.read_features(spark, built)
    vector_counts = []
    original_lookup = features.lookup

    def spy_lookup(issues_df, vectors_df, *join_keys, **kwargs):
        vector_counts.append(vectors_df.count())
        return original_lookup(issues_df, vectors_df, *join_keys, **kwargs)

    monkeypatch.setattr(features, "lookup", spy_lookup)
    actual = [
        row.features
        for row in features.with_compact_vector(
            features_df.union(features_df)
        ).collect()
    ]
    assert len(actual) == 2 * len(ISSUES)
    assert vector_counts == [
        features_df.select("days_before", *features.CODE_COLUMNS).distinct().count()
    ]
    assert np.linalg.norm(actual, axis=1) == approx(1)
