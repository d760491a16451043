"""Tests for how staging a DataFrame affects the Spark session config."""

import pytest

from foldwise.llm.frames import SHUFFLE_CLEANUP_KEY, stage
from foldwise.runtime import run_in_parallel
from tests.support import configured


@pytest.mark.parametrize("setting", ["true", "false"])
def test_concurrent_staging_preserves_session_config(spark, setting):
    with configured(spark, {SHUFFLE_CLEANUP_KEY: setting}):
        row_counts = run_in_parallel(
            spark, lambda n: stage(spark.range(n).distinct()).count(), range(6)
        )
        assert (
            row_counts == list(range(6))
            and spark.conf.get(SHUFFLE_CLEANUP_KEY) == setting
        )
