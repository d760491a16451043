"""Test the shuffle payloads of distributed training passes."""

import pickle

import numpy as np
from pyspark import RDD

from foldwise.models import tallies
from foldwise.runtime import ship_package


def test_shuffle_compacts_integer_sums_and_preserves_fractional_sums(
    spark, monkeypatch
):
    cells = np.append(np.arange(999), 70_000)
    payload_sizes = []
    original_partition_by = RDD.partitionBy
    amounts = [cells % 200 * 1.0, cells * -7.0, cells / 3 + 2.0**24]

    def make_request(values):
        return tallies.AggregationRequest(
            1, 70_001, lambda _: (cells, np.ones(1000), values), lambda *sums: sums[-1]
        )

    def spy_partition_by(rdd, *args):
        payload_sizes.extend(len(pickle.dumps(record)) for record in rdd.collect())
        return original_partition_by(rdd, *args)

    ship_package(spark)
    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    chunks = spark.sparkContext.parallelize([(0, 0, None)], 1)
    results = tallies._answers(
        chunks, [(0, make_request(values)) for values in amounts]
    )
    np.testing.assert_array_equal(np.vstack(results)[:, cells], amounts)
    assert payload_sizes[0] < 7 * 1000 and payload_sizes[1] < 10 * 1000
