"""Test that every operator with a shuffle returns the same result under repeated executor loss."""

import pytest

from stallwise.llm import jobs
from tests.compare import assert_same_rows
from tests.faults import check_with_executor_loss

# Benchmark overlap detection is a single scan, so it leaves no state on the executors to lose.
JOBS_WITH_SHUFFLE = [job for job in jobs.REPORTS if job is not jobs.benchmark_overlap]


@pytest.fixture(scope="module")
def split_dir(spark, sample_dir, tmp_path_factory):
    """Repartition the sample corpus into multiple files so that each table is read by multiple tasks."""
    output_dir = tmp_path_factory.mktemp("split")
    for table in ("documents", "embeddings", "pages", "benchmark"):
        jobs.read_corpus_table(spark, sample_dir, table).repartition(3).write.parquet(
            f"{output_dir}/{table}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SHUFFLE)
def test_job_recovers_from_executor_loss(spark, split_dir, job):
    expected = job(spark, split_dir).collect()
    check_with_executor_loss(
        spark, lambda: assert_same_rows(job(spark, split_dir).collect(), expected)
    )
