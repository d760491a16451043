"""Test that linear learners share the cached moments of a training set."""

import numpy as np
from pytest import approx

from foldwise.models.least_squares import BayesianRidge, LeastSquares
from foldwise.models.training import TrainingSet
from tests.support import count_jobs, make_training_df


def test_subsequent_linear_fits_trigger_no_spark_jobs(spark):
    features = np.random.default_rng(0).normal(size=(50, 2))
    with TrainingSet(make_training_df(spark, features, features @ [2, -1])) as training:
        assert LeastSquares().fit(training)[0].weights == approx([2, -1])
        for learner in (LeastSquares(l1=1e-6), BayesianRidge()):
            assert count_jobs(spark, lambda learner=learner: learner.fit(training)) == 0
            assert learner.fit(training)[0].weights == approx([2, -1], abs=1e-3)
