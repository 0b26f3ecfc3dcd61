"""Tests that row-numbering and iterative jobs return the same results when shuffle output is lost mid-run."""

import pytest

from tallyard.plans import customers, recommending
from tests.support import assert_survives_lost_shuffles


@pytest.mark.parametrize(
    "job", [customers.customer_metrics, recommending.product_families]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, job):
    assert_survives_lost_shuffles(spark, job, small_dir)
