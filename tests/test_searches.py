"""Test model selection with minimised and maximised metrics, and across model families."""

import numpy as np
import pandas as pd
from pytest import approx

from foldwise.models import validation
from foldwise.models.margins import KernelMarginClassifier, LinearSvm, Logistic
from foldwise.plans.issues.scorer_search import CANDIDATE_MODELS, issue_scorer_search
from tests.made_up import ISSUES, TRUE_COUNTS
from tests.support import make_training_df, read_csv, read_report, rms, to_pandas

VIEWS = pd.Series({key: views for key, (*_, views) in TRUE_COUNTS.items()})


def f1(y_pred, y_true):
    return 2 * (y_pred & y_true).sum() / max(y_pred.sum() + y_true.sum(), 1)


REFERENCE_SCORERS = {
    "rmsle": (lambda p, y: rms(np.log1p(p) - np.log1p(y)), "idxmin"),
    "mae": (lambda p, y: (p - y).abs().mean(), "idxmin"),
    "f1": (lambda p, y: f1(p > 0.5, y > 0), "idxmax"),
}


def test_errors_are_minimised_and_f1_is_maximised(spark, built, output):
    result_df = issue_scorer_search(spark, built, output)
    pdf = to_pandas(result_df, "scorer", "candidate", "issue_id").reset_index()
    pdf["views"] = VIEWS[pdf.issue_id].to_numpy()
    reported = (
        read_report(output, "fold_scores")
        .set_index(["scorer", "candidate", "fold"])
        .score
    )
    for scorer, (score_fn, selection_method) in REFERENCE_SCORERS.items():
        scorer_pdf = pdf[pdf.scorer == scorer]
        fold_scores = scorer_pdf.groupby(["candidate", "fold"])[
            ["predicted_views", "views"]
        ].apply(
            lambda fold, score_fn=score_fn: score_fn(fold.predicted_views, fold.views)
        )
        assert len(fold_scores) == 60 and list(reported[scorer].sort_index()) == approx(
            list(fold_scores)
        )
        mean_scores = fold_scores.groupby("candidate").mean()[list(CANDIDATE_MODELS)]
        best = getattr(mean_scores.round(9), selection_method)()
        test_pdf = scorer_pdf[scorer_pdf.fold.isna()]
        assert list(scorer_pdf.mean_score) == approx(
            list(mean_scores[scorer_pdf.candidate])
        )
        assert list(scorer_pdf.is_best) == list(scorer_pdf.candidate == best) and set(
            test_pdf.candidate
        ) == {best}
        assert (
            scorer_pdf.issue_id.nunique() == len(ISSUES)
            and scorer_pdf.predicted_views.min() >= 0
        )
        csv_rows = read_csv(f"{output}/predictions/by_{scorer}", ["id", "num_views"])
        assert sorted(int(key) for key, _ in csv_rows) == list(test_pdf.issue_id)


def test_mixed_grid_search_selects_best_model_family(spark):
    points = np.random.default_rng(3).normal(size=(300, 2))
    grids = {
        "any": [
            Logistic(1e-6),
            KernelMarginClassifier(10, gamma=5),
            LinearSvm(100),
            Logistic(1e-5),
        ]
    }
    for labels, best_index in (
        (np.hypot(*points.T) > 1.2, 1),
        (points.sum(axis=1) > 0.5, 2),
    ):
        trials = validation.tune(grids, make_training_df(spark, points, labels), 3)
        assert [trial.setting_no for trial in trials] == [0, 1, 2, 3]
        assert validation.select_best_learners(grids, trials) == {
            "any": grids["any"][best_index]
        }
