"""Test passenger jobs whose output depends on randomisation or fitting."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from foldwise.models.validation import build_param_grid
from foldwise.plans.passengers import features, samples, sql
from tests.made_up import PASSENGERS, TRUE_SURVIVAL
from tests.support import (
    assert_same_rows,
    get_modification_times,
    read_csv,
    read_report,
    run_sql,
    to_pandas,
    write_tables,
)

KNOWN_LABELS = pd.Series({row[0]: row[1] for row in PASSENGERS if row[1] in (0, 1)})
HEADER = ["PassengerId", "Survived"]


def accuracy(predictions: pd.Series) -> float:
    return np.mean([TRUE_SURVIVAL[key] == value for key, value in predictions.items()])


def write_flipped_labels(folder, passenger_ids) -> str:
    rows = [
        (row[0], 1 - row[1], *row[2:]) if row[0] in passenger_ids else row
        for row in PASSENGERS
    ]
    return write_tables(folder, passengers=rows)


@pytest.fixture(scope="module")
def reversed_rows(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reversed"), passengers=PASSENGERS[::-1]
    )


def test_seeded_shuffle_is_deterministic_permutation(spark, built, reversed_rows):
    def get_positions(folder, **options):
        shuffled_df = samples.passenger_seeded_shuffle(spark, folder, **options)
        return list(to_pandas(shuffled_df, "passenger_id").shuffled_no)

    baseline = get_positions(built)
    assert sorted(baseline) == list(range(1, len(KNOWN_LABELS) + 1))
    assert baseline == get_positions(reversed_rows) != get_positions(built, seed=30)
    assert abs(np.corrcoef(baseline, sorted(baseline))[0, 1]) < 5 / np.sqrt(
        len(baseline)
    )


def test_stratified_samples_have_exact_class_sizes(spark, built):
    class_sizes = KNOWN_LABELS.value_counts().sort_index()
    for job, expected in [
        (samples.passenger_balanced_sample, [class_sizes.min()] * 2),
        (samples.passenger_proportional_sample, list(class_sizes // 4)),
    ]:
        by_class = to_pandas(job(spark, built), "passenger_id").groupby("survived")
        assert list(by_class.kept.sum()) == list(by_class.quota.max()) == expected
        assert (
            list(by_class.size())
            == list(by_class.class_size.max())
            == list(class_sizes)
        )


def test_feature_hashing_is_consistent_per_name_and_sums_collisions(spark, built):
    hashed_df = features.passenger_hashed_features(spark, built, width=4)
    expected = run_sql(
        built, f"SELECT * EXCLUDE (is_training) FROM ({sql.MAP_ENTRIES})"
    )
    assert_same_rows(hashed_df.select(*expected.column_names), expected)
    pdf = hashed_df.toPandas()
    assert pdf.groupby("feature_name")[["slot", "slot_sign"]].nunique().max().max() == 1
    assert set(pdf.slot) == {0, 1, 2, 3} and set(pdf.slot_sign) == {-1, 1}
    signed_values = (pdf.slot_sign * pdf.feature_value).groupby(
        [pdf.passenger_id, pdf.slot]
    )
    assert list(pdf.slot_value) == approx(list(signed_values.transform("sum")))


def test_feature_sets(spark, built, reversed_rows, output):
    result_df = features.passenger_feature_sets(spark, built, output)
    for statement in (
        sql.GLOBAL_IMPUTATION,
        sql.CLASS_IMPUTATION,
        sql.CATEGORY_CODES,
        sql.NAME_FIELDS,
    ):
        expected = run_sql(built, statement)
        common_columns = [
            name for name in expected.column_names if name in result_df.columns
        ]
        assert_same_rows(
            result_df.select(*common_columns), expected.select(common_columns)
        )

    pdf = to_pandas(features.load_feature_set(spark, output, "default"), "passenger_id")
    validation_counts = pdf[pdf.split == "validation"].survived.value_counts()
    assert validation_counts.to_dict() == (KNOWN_LABELS.value_counts() // 10).to_dict()
    assert list(pdf.survived.fillna(-1)) == [
        -1 if r[1] is None else r[1] for r in PASSENGERS
    ]
    assert set(pdf.index[pdf.split != "test"]) == set(KNOWN_LABELS.index)
    y_train = pdf.survived.where(pdf.split == "train")
    rates = (
        y_train.fillna(y_train.mean())
        .groupby(pdf.surname)
        .transform("mean")
        .fillna(y_train.mean())
    )
    assert list(pdf.surname_rate) == approx(list(rates))
    assert read_report(output, "set_sizes_default").n_passengers.sum() == len(
        PASSENGERS
    )

    mtimes_before = get_modification_times(output, "feature_sets/default/**/part-*")
    other_df = features.passenger_feature_sets(
        spark, reversed_rows, output, name="other"
    )
    assert list(to_pandas(other_df, "passenger_id").split) == list(pdf.split)
    assert (
        get_modification_times(output, "feature_sets/default/**/part-*")
        == mtimes_before
    )
    assert (
        features.load_feature_set(spark, output, "other", "validation", 1).count()
        == validation_counts[1]
    )


def test_feature_set_name_rejects_path_traversal(spark, built):
    with pytest.raises(ValueError, match="name"):
        features.passenger_feature_sets(spark, built, name="..")
