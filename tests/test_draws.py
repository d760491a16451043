"""Tests for per-tree sample counts of pooled rows."""

import numpy as np
import pytest

from foldwise.arrays import splitmix64_mix
from foldwise.models import binning
from foldwise.models.forests import BOOTSTRAP_PROBABILITIES
from foldwise.models.tallies import RowBatch
from foldwise.models.trees import tree_seeds


@pytest.mark.parametrize("chances", [BOOTSTRAP_PROBABILITIES, (0.4, 0.6)])
def test_sample_counts_match_inverse_cdf_with_few_binary_searches(monkeypatch, chances):
    ids = np.arange(20_000)
    seeds = tree_seeds(1, range(3))
    batch = RowBatch(ids, None, None, None, 1 + ids % 63, None)
    cdf_table = binning._build_cdf_table(chances)
    uniforms = (
        (splitmix64_mix(seeds[:, None] ^ ids.view(np.uint64)) >> 32) + 0.5
    ) / 2**32
    expected = (
        np.searchsorted(cdf_table.ravel(), batch.count + uniforms)
        - batch.count * cdf_table.shape[1]
    )
    np.testing.assert_array_equal(
        binning.compute_sample_counts(batch, seeds, chances), expected
    )

    search_sizes, searchsorted = [], np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda *args: search_sizes.append(args[1].size) or searchsorted(*args),
    )
    binning.compute_sample_counts(batch, seeds, chances)
    assert sum(search_sizes) < 0.1 * expected.size
