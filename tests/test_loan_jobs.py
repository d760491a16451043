"""Tests for loan jobs against NumPy reference implementations and held-out losses."""

import gzip

import numpy as np
import pandas as pd
from pytest import approx

from foldwise.plans.loans import features, regression
from foldwise.sources.schemas import LOAN_FEATURE_COLUMNS
from tests.brute_force import fit_elastic_net
from tests.made_up import LOANS, TRUE_LOSSES
from tests.support import read_csv, read_report, rms, to_pandas, write_tables

TABLE = (
    pd.DataFrame(LOANS, columns=["id", *LOAN_FEATURE_COLUMNS, "loss"])
    .set_index("id")
    .sort_index()
)
TABLE = TABLE.astype(float).replace(np.inf, np.nan)
MEASURES = TABLE.dropna(subset="loss").drop(columns="loss")
LOSSES = TABLE.loss.dropna().to_numpy()
IMPUTED = MEASURES.fillna(MEASURES.mean()).fillna(0)
STANDARDISED = np.where(
    MEASURES.nunique() > 1, (IMPUTED - IMPUTED.mean()) / IMPUTED.std(ddof=0), 0
)


def fold_errors(**penalty):
    errors = []
    for holdout_idx in np.array_split(np.arange(len(LOSSES)), 10):
        model = fit_elastic_net(
            np.delete(STANDARDISED, holdout_idx, 0),
            np.delete(LOSSES, holdout_idx),
            **penalty,
        )
        errors.append(
            np.abs(model(STANDARDISED[holdout_idx]) - LOSSES[holdout_idx]).mean()
        )
    return errors


def test_least_squares_handles_duplicate_constant_and_large_valued_columns(
    spark, built
):
    folds = to_pandas(regression.loan_linear_cross_validation(spark, built), "fold")
    assert list(folds.mae) == approx(fold_errors(), rel=1e-8)
    assert folds.n_loans.sum() == len(LOSSES)
    assert list(folds.mean_mae) == approx([folds.mae.mean()] * 10)


def test_selects_alpha_by_cv_error_and_refits(spark, built, output):
    results = to_pandas(
        regression.loan_penalized_regression(spark, built, output), "penalty", "alpha"
    )
    weights = to_pandas(
        spark.read.parquet(f"{output}/weights"), "penalty", "feature_name"
    ).weight
    for penalty, param_name in {"lasso": "l1", "ridge": "l2"}.items():
        cv_results = results.loc[penalty]
        expected = [
            np.mean(fold_errors(**{param_name: alpha})) for alpha in cv_results.index
        ]
        assert list(cv_results.mean_mae) == approx(expected, rel=1e-8)
        assert list(cv_results.index[cv_results.is_best]) == [
            cv_results.mean_mae.idxmin()
        ]
        reference_model = fit_elastic_net(
            STANDARDISED, LOSSES, **{param_name: cv_results.mean_mae.idxmin()}
        )
        weighted_sums = (
            STANDARDISED @ weights[penalty][list(LOAN_FEATURE_COLUMNS)].to_numpy()
        )
        assert weights[penalty, "intercept"] + weighted_sums == approx(
            reference_model(STANDARDISED), abs=1e-6
        )


def test_returns_no_rows_with_fewer_loans_than_folds(spark, tmp_path):
    input_dir = write_tables(tmp_path, loans=LOANS[:9])
    assert regression.loan_linear_cross_validation(spark, input_dir).collect() == []
    assert regression.loan_penalized_regression(spark, input_dir).collect() == []


def test_boosting_predicts_held_out_losses_from_gzipped_csv(spark, tmp_path, output):
    files = {
        name: f"{tmp_path}/{name}.csv.gz" for name in ("loans_train", "loans_test")
    }
    TABLE.dropna(subset="loss").to_csv(files["loans_train"], na_rep="NA")
    TABLE[TABLE.loss.isna()].drop(columns="loss").to_csv(
        files["loans_test"], na_rep="NA"
    )
    results = to_pandas(
        regression.loan_loss_prediction(spark, files, output), "loan_id"
    )
    assert list(results.is_test) == list(TABLE.loss.isna())
    predictions = results.predicted_loss[results.is_test]
    true_losses = np.array([TRUE_LOSSES[loan_id] for loan_id in predictions.index])
    assert rms(predictions - true_losses) < 0.4 * true_losses.std()
    exported = read_csv(f"{output}/predictions", ["id", "loss"])
    assert {
        int(loan_id): float(loss) for loan_id, loss in exported
    } == predictions.to_dict()


def test_saved_model_scores_delivery_without_training_data(spark, tmp_path, output):
    test_loans = TABLE[TABLE.loss.isna()].drop(columns="loss")
    delivery = test_loans.assign(
        loss=[
            TRUE_LOSSES[loan_id] if loan_id % 2 else None
            for loan_id in test_loans.index
        ]
    )
    header, *lines = delivery.to_csv(na_rep="NA").splitlines()
    malformed = [
        lines[0] + ",1",
        "1" + ",NaN" * 41,
        "-1" + ",1" * 41,
        "1" + ",1e999" * 41,
        "",
    ]
    records = [header, *lines, " id ,cut", lines[0], *malformed]
    csv_records = [
        (record_id, "loans", text) for record_id, text in enumerate(records, 1)
    ]
    input_dir = write_tables(tmp_path, loans=LOANS, csv_records=csv_records)
    scored = to_pandas(
        regression.loan_delivery_scoring(spark, input_dir, output), "record_id"
    )

    assert list(scored.status) == [
        "header",
        *["ok"] * len(lines),
        "header",
        "ok",
        *["rejected"] * 5,
    ]
    is_ok = list(scored.status == "ok")
    assert list(scored.predicted_loss.notna()) == list(scored.loan_id.notna()) == is_ok
    errors = (scored.predicted_loss - scored.loss).dropna()
    assert rms(errors) < 0.4 * scored.loss.std()
    assert read_report(output, "delivery_error").mae[0] == approx(errors.abs().mean())
    exported = read_csv(f"{output}/predictions", ["id", "loss"])
    assert len(exported) == (scored.status == "ok").sum() - len(errors)
    assert spark.read.parquet(f"{output}/quarantine").count() == len(malformed)

    (tmp_path / "new.csv.gz").write_bytes(
        gzip.compress("\n".join([*records, ""]).encode())
    )
    inputs = {"loss_model": output, "loans_csv": f"{tmp_path}/new.csv.gz"}
    rescored = to_pandas(regression.loan_delivery_scoring(spark, inputs), "record_id")
    pd.testing.assert_frame_equal(rescored, scored)


def test_stored_loans_are_imputed_with_approximate_medians(spark, built, output):
    medians = to_pandas(
        features.approx_loan_medians(spark, built, output), "feature_name"
    )
    for name, values in MEASURES.items():
        row = medians.loc[name]
        assert (row.n_present, row.n_missing) == (values.count(), values.isna().sum())
        assert (
            row.fill_value in set(values) if row.n_present else np.isnan(row.fill_value)
        )
        max_tail_count = max(sum(values < row.fill_value), sum(values > row.fill_value))
        assert max_tail_count <= 0.501 * row.n_present
    imputed_loans = to_pandas(spark.read.parquet(f"{output}/filled_loans"), "loan_id")
    np.testing.assert_array_equal(imputed_loans, TABLE.fillna(medians.fill_value))
