"""Tests for forests persisted as tables, out-of-bag scores, and the jobs that use both."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from foldwise.models import binning, forest_tables, forests, tallies
from foldwise.models.forest_tables import ForestTable
from foldwise.models.forests import ForestClassifier, ForestRegressor
from foldwise.models.out_of_bag import out_of_bag_scores
from foldwise.models.training import TrainingSet
from foldwise.models.trees import tree_seeds
from foldwise.models.validation import build_param_grid
from foldwise.plans.vectors.forests import vector_delivery_scoring, vector_forest_search
from foldwise.sources.model_store import ModelStore
from tests.support import make_training_df, read_csv, to_pandas

RNG = np.random.default_rng(0)
FEATURES = RNG.normal(size=(300, 4))
CLASSES = (FEATURES[:, 0] + FEATURES[:, 1] + RNG.normal(0, 0.5, 300) > 0).astype(float)
RANDOM_LABELS = RNG.integers(0, 2, 300).astype(float)


def scores(df):
    return to_pandas(df, "id").score.to_numpy()


def refit_and_score(forest, df):
    with TrainingSet(df) as training:
        return scores(forest.predict(training, df))


def test_loaded_forest_matches_refit_and_scores_in_bounded_batches(
    spark, monkeypatch, output
):
    df = make_training_df(spark, FEATURES, CLASSES)
    forest = ForestClassifier(n_trees=12)
    expected = refit_and_score(forest, df)
    node_counts = []

    def spy_wave_votes(scoring_rows, tree_batch, *args):
        node_counts.append(sum(len(trees.value) for trees, _ in tree_batch.values()))
        return forests.wave_votes(scoring_rows, tree_batch, *args)

    monkeypatch.setattr(forests, "WAVE_NODES", 2500)
    monkeypatch.setattr(forest_tables, "wave_votes", spy_wave_votes)
    ModelStore(spark, output).save(ForestTable.fit(df, forest))
    assert scores(ModelStore(spark, output).load()(df)) == approx(expected)
    assert len(node_counts) == 3 and max(node_counts) <= 2500


def test_forest_table_can_be_truncated_and_extended(spark):
    df = make_training_df(spark, FEATURES, FEATURES[:, 0])
    truncated = ForestTable.fit(df, ForestRegressor(n_trees=5)).first_trees(3)
    assert scores(truncated(df)) == approx(
        refit_and_score(ForestRegressor(n_trees=3), df)
    )
    extended = truncated.grown_to(df, 9)
    assert sorted(extended.trees.selectExpr("first", "size(roots)").collect()) == [
        (0, 5),
        (5, 4),
    ]
    assert scores(extended(df)) == approx(
        refit_and_score(ForestRegressor(n_trees=9), df)
    )
    assert extended(df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="does not begin"):
        extended.first_trees(10)
    with pytest.raises(ValueError, match="other examples"):
        extended.grown_to(df.where("id < 100"), 11)
    with pytest.raises(ValueError, match="no labelled rows"):
        ForestTable.fit(df.limit(0), extended.forest)


def test_out_of_bag_scores_average_trees_that_did_not_sample_the_row(
    spark, monkeypatch
):
    monkeypatch.setattr(forests, "WAVE_NODES", 3000)
    param_grid = build_param_grid(ForestClassifier(), n_trees=(8, 3))
    with TrainingSet(make_training_df(spark, FEATURES, CLASSES)) as training:
        actual = to_pandas(
            out_of_bag_scores(param_grid, training), "setting_no", "id"
        ).score
        table, edges = binning.binned(training, 0, True)
    pooled_rows = table.rows.withColumn("state", F.lit(0.0)).toArrow().sort_by("id")
    batch = tallies.RowBatch.of(pooled_rows)
    bins = binning.to_bins(edges[0], FEATURES)
    trees, _ = tallies._train_on_table(
        partial(param_grid[0].recipe(4).grow, 4, range(8)), pooled_rows
    )
    weights = binning.compute_sample_weights(
        batch, tree_seeds(0, range(8)), forests.BOOTSTRAP_PROBABILITIES
    )
    weights_by_bins = dict(zip(map(bytes, batch.features), weights.T, strict=True))
    for setting_no, forest in enumerate(param_grid):
        expected = []
        for row_bins, votes in zip(bins, trees.value[trees.leaves(bins)], strict=True):
            oob_votes = [
                votes[n]
                for n in range(forest.n_trees)
                if not weights_by_bins[bytes(row_bins)][n]
            ]
            expected.append(np.mean(oob_votes) if oob_votes else np.nan)
        assert actual[setting_no].to_numpy() == approx(expected, nan_ok=True)
    assert actual[1].isna().any()


def test_out_of_bag_scores_do_not_leak_labels(spark):
    features = np.vstack([FEATURES] * 2)
    labels = np.r_[RANDOM_LABELS, CLASSES]
    with TrainingSet(
        make_training_df(spark, features, labels, np.arange(600) // 300)
    ) as training:
        is_correct = (
            scores(out_of_bag_scores([ForestClassifier(60)], training)) > 0.5
        ) == labels
    assert is_correct[:300].mean() < 0.58 and is_correct[300:].mean() > 0.8


def test_out_of_bag_scoring_handles_duplicates_and_rejects_invalid_params(spark):
    df = make_training_df(
        spark, [[0.0]] * 400 + [[1.0]] * 2, [1] * 100 + [0] * 300 + [1] * 2
    )
    with TrainingSet(df) as training:
        actual = scores(out_of_bag_scores([ForestClassifier(200)], training))
        with pytest.raises(ValueError, match="leave no example out"):
            out_of_bag_scores([ForestClassifier(1)], training)
    # When one row of the duplicate pair is out of bag, so is the other with probability 1 / e.
    assert actual[:400] == approx(0.25, abs=0.01) and actual[400:] == approx(
        0.72, abs=0.08
    )
    with TrainingSet(df.limit(0)) as training:
        assert out_of_bag_scores([ForestClassifier()], training).isEmpty()


def test_delivery_scoring_trains_a_forest_when_none_is_provided(spark, built, empty):
    scored = to_pandas(vector_delivery_scoring(spark, built, n_trees=5), "record_id")
    assert (
        list(scored.p1.notna()) == list(scored.status == "ok")
        and scored.p1.count() == 4
    )
    assert vector_forest_search(spark, empty).isEmpty()


def test_forest_fit_too_large_for_one_task_uses_one_aggregation_pass(
    spark, monkeypatch
):
    df = make_training_df(spark, FEATURES, CLASSES)
    forest = ForestClassifier(n_trees=4)
    expected = refit_and_score(forest, df)
    passes = []
    original_answers = tallies._answers
    monkeypatch.setattr(tallies, "TASK_VALUES", 200 * (4 + tallies.ROW_OVERHEAD_VALUES))
    monkeypatch.setattr(
        tallies, "_answers", lambda *args: passes.append(1) or original_answers(*args)
    )
    assert scores(ForestTable.fit(df, forest)(df)) == approx(expected)
    assert len(passes) == 1
