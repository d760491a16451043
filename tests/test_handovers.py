"""Tests for the serialisation of rows that a large fit sends to training tasks."""

import numpy as np
import pytest
from pyspark import RDD

from foldwise.models import tallies
from foldwise.runtime import ship_package


@pytest.mark.parametrize("scale, row_bytes", [(1, 7), (0.1, 14)])
def test_labels_and_weights_are_serialised_compactly(
    spark, monkeypatch, scale, row_bytes
):
    labels = np.arange(1000.0) % 2 * scale
    payload_sizes = []
    original_to_df = RDD.toDF
    columns = np.zeros((1000, 4), "u1"), labels, np.full(1000, 200.0)

    def start_training(_):
        return tallies.sum_over_rows(1000, lambda batch: batch.label * batch.weight * 2)

    def spy_to_df(rdd, schema):
        payload_sizes.extend(len(payload) for _, payload in rdd.collect())
        return original_to_df(rdd, schema)

    ship_package(spark)
    monkeypatch.setattr(RDD, "toDF", spy_to_df)
    request = tallies.GroupTrainingRequest(
        [1000], lambda _: [(0, columns)], start_training
    )
    chunks = spark.sparkContext.parallelize([(0, 0, None)], 1)
    ((actual,),) = tallies._run_group_training(chunks, [(0, request)])
    assert list(actual) == list(labels * 400) and sum(payload_sizes) < row_bytes * 1000
