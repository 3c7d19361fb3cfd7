"""Tests comparing each job with its SQL definition on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallwise import definitions
from stallwise.cli import jobs
from stallwise.models.catalog import open_tables
from tests.compare import assert_matches_definition

JOBS = jobs()
JOBS_WITH_DEFINITION = [name for name in JOBS if name in definitions.names()]
JOBS_WITHOUT_DEFINITION = [name for name in JOBS if name not in JOBS_WITH_DEFINITION]
JOBS_WITH_SKEW_HANDLING = (
    "fct_orders",
    "fct_payments",
    "mart_peer_benchmarks",
    "mart_weekly_category_sales",
    "merchant_peer_standing",
    "merchant_service_vs_peers",
    "merchant_punctuality_vs_peers",
    "merchant_payment_mix",
    "delivery_by_distance",
    "reconcile_order_payments",
    "weekly_sales_restatement",
    "stream_sales_fact",
    "stream_merchant_monthly",
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected jobs' comparisons concurrently, since small jobs spend most of their time waiting."""
    data_dir = request.getfixturevalue(request.param)
    test_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name):
        assert_matches_definition(
            JOBS[name](spark.newSession(), data_dir), name, data_dir
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            case["job"]: pool.submit(compare, case["job"])
            for case in test_cases
            if case["comparisons"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("model", ["dim_date", "stg_category_translation"])
def test_model_without_a_job_matches_its_definition(spark, awkward_dir, model):
    assert_matches_definition(
        open_tables(spark, awkward_dir)[model], model, awkward_dir
    )


def test_forecasts_and_estimates_return_no_rows_for_empty_input(spark, empty_dir):
    def count_rows(name):
        return JOBS[name](spark.newSession(), empty_dir).count()

    with ThreadPoolExecutor(max_workers=6) as pool:
        counts = dict(
            zip(JOBS_WITHOUT_DEFINITION, pool.map(count_rows, JOBS_WITHOUT_DEFINITION))
        )
    assert counts == dict.fromkeys(JOBS_WITHOUT_DEFINITION, 0) | {
        "approx_raw_profile": 52
    }
