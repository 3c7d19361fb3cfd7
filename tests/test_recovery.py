"""Tests that jobs produce exact results despite repeated executor loss."""

import pytest

from stallwise.cli import jobs
from tests.compare import assert_matches_definition
from tests.faults import check_with_executor_loss


@pytest.mark.parametrize(
    "name",
    ["fct_orders", "mart_weekly_category_sales", "orders_upsert", "load_order_reviews"],
)
def test_salted_job_recovers_from_executor_loss(
    own_session, eager_salting, sample_dir, name
):
    def run_and_verify():
        assert_matches_definition(
            jobs()[name](own_session, sample_dir), name, sample_dir
        )

    check_with_executor_loss(own_session, run_and_verify)
