"""Tests for count vectors encoded as bytes."""

import numpy as np
import pyarrow as pa

from foldwise.arrays import (
    COMPACT_VECTOR,
    to_compact_vector,
    encode_compact_vectors,
    vectors_to_matrix,
)
from foldwise.models.forests import ForestClassifier
from foldwise.models.training import TrainingSet
from tests.support import make_training_df, to_pandas


def test_encoding_preserves_values_that_do_not_fit_in_a_byte():
    matrix = np.array([[0, 255], [256, 1], [3, 4], [-1, 0.5], [np.nan, np.inf]])
    encoded = encode_compact_vectors(matrix)
    np.testing.assert_array_equal(
        vectors_to_matrix(pa.chunked_array([encoded[:2], encoded[2:]])), matrix
    )
    assert vectors_to_matrix(encoded[2:3]).tobytes() == bytes([3, 4])


def test_forest_scores_match_on_compact_and_dense_vectors(spark):
    counts = np.random.default_rng(0).choice([0.0, 0, 0, 1, 2, 44, 300], (300, 5))
    dense_df = make_training_df(spark, counts, counts[:, 0] > 255)
    compact_df = dense_df.withColumn("features", to_compact_vector("features"))

    def fit_and_score(df):
        with TrainingSet(df) as training:
            return list(to_pandas(ForestClassifier().predict(training, df), "id").score)

    assert dict(compact_df.dtypes)["features"] == COMPACT_VECTOR
    assert fit_and_score(compact_df) == fit_and_score(dense_df)
