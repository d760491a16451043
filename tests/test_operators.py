"""Test DataFrame operators against plain Python and check how their plans handle key skew."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from foldwise.operators import joins, metrics, ordering, sampling
from foldwise.runtime import create_small_dataframe
from tests.support import configured, get_executed_plan, to_pandas

# Force large-input plans on small tables: multiple shuffle partitions and no auto-broadcast joins.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def hot_rows(spark):
    return spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(hot_rows, null_safe):
    joined_df = joins.lookup(
        hot_rows, hot_rows.groupBy("key").count(), ["key"], null_safe=null_safe
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        joins.lookup(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("limit, is_broadcast", [(10, True), (2, False)])
def test_group_values_are_broadcast_only_within_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", limit)
    df = spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS key")
    joined_df = joins.GroupValues(df.groupBy("key").agg(F.sum("id")), ["key"]).onto(df)
    assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
    assert [row[-1] for row in sorted(joined_df.collect())] == [3, 5, 7, 3, 5, 7]


def test_top_per_group_applies_partial_limit_before_shuffle(hot_rows):
    plan = get_executed_plan(ordering.top_per_group(hot_rows, ["key"], ["value"], 3))
    assert plan.index("Exchange") < plan.index(", Partial")


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), n, rng.randrange(9)) for n in range(900)
    ]
    df = create_small_dataframe(spark, rows, "kind STRING, n INT, amount INT")
    actual = ordering.running_totals(
        df, [F.desc("n")], {"sum": "amount"}, ["kind"]
    ).collect()
    for kind in ("hot", "a", None):
        group_rows = sorted(
            (row for row in actual if row.kind == kind), key=lambda row: -row.n
        )
        expected = list(
            accumulate(amount for k, _, amount in reversed(rows) if k == kind)
        )
        assert [row.sum for row in group_rows] == expected
        assert {row.sum_total for row in group_rows} == {expected[-1]}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(-4, 4), min_size=1), min_size=8))
def test_medians_are_exact(spark, groups):
    rows = [
        (group_id, x) for group_id, group in enumerate(groups) for x in [*group, None]
    ]
    medians_df = ordering.exact_medians(
        create_small_dataframe(spark, rows, "g INT, x INT"), "x", ["g"]
    )
    assert dict(medians_df.collect()) == dict(enumerate(map(statistics.median, groups)))


def test_exact_sample_meets_quota_regardless_of_partitioning(spark):
    df = spark.range(900).selectExpr(
        "id", "IF(id < 549, 0, IF(id < 891, 1, NULL)) AS label"
    )

    def collect_sample(input_df, seed):
        marked_df = sampling.mark_exact_sample(
            input_df, "id", sampling.percent_quota(10), seed, ["label"]
        )
        assert marked_df.count() == 900
        return {(row.id, row.label) for row in marked_df.where("drawn").collect()}

    baseline = collect_sample(df, 0)
    assert Counter(label for _, label in baseline) == {0: 54, 1: 34}
    assert baseline == collect_sample(
        df.repartition(5).sortWithinPartitions(F.desc("id")), 0
    )
    assert len(baseline & collect_sample(df, 1)) < 25


def test_sample_size_is_exact_for_large_input(spark):
    marked_df = sampling.mark_exact_sample(
        spark.range(300_000), "id", sampling.fixed_quota(123_457), 3
    )
    n_sampled, mean_id = marked_df.where("drawn").agg(F.count("*"), F.avg("id")).first()
    assert n_sampled == 123_457
    assert mean_id == approx(150_000, rel=0.01)


@pytest.mark.parametrize("n_rows", [0, 3, 4, 103])
def test_remainder_rows_are_assigned_to_first_folds(spark, n_rows):
    rows = sorted(
        sampling.assign_consecutive_folds(spark.range(n_rows), "id", 4).collect()
    )
    expected_folds = np.array_split(np.arange(n_rows), 4)
    assert [row.fold for row in rows] == [
        k for k, fold in enumerate(expected_folds) for _ in fold
    ]


def test_random_folds_are_balanced_and_shuffled(spark):
    folds = to_pandas(
        sampling.assign_random_folds(spark.range(1003), "id", 10, 29), "id"
    ).fold
    assert sorted(folds.value_counts()) == [100] * 7 + [101] * 3
    assert abs(np.corrcoef(folds.index, folds)[0, 1]) < 0.15


@pytest.mark.parametrize(
    "counts, expected",
    [
        ((117, 111, 225, 438), (62.290, 41.053, 56.665, 60.292)),
        ((259, 76, 83, 473), (82.155, 76.514, 81.062, 82.119)),
        ((0, 0, 0, 5), (100, 0, 50, 100)),
    ],
)
def test_percent_metrics(spark, counts, expected):
    df = create_small_dataframe(
        spark,
        [counts],
        ", ".join(f"{name} BIGINT" for name in metrics.CONFUSION_COLUMNS),
    )
    assert metrics.percent_metrics(df).first() == expected


def test_rmsle_and_mae_on_counts(spark):
    pairs = zip([1, 0, 3, 2, 1, 0], [1, -0.5, 1, 3, 0, 0], strict=True)
    errors_df = create_small_dataframe(
        spark, pairs, "actual INT, predicted DOUBLE"
    ).agg(
        metrics.rmsle("predicted", "actual"),
        metrics.mean_absolute_error("predicted", "actual"),
    )
    assert tuple(errors_df.first()) == approx((0.417067, 0.75), abs=1e-6)
