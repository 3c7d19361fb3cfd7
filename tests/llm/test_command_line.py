"""Tests for running reports by name from the command line."""

import pytest
from pyspark.errors import AnalysisException

from stallwise.llm import jobs
from stallwise.llm.__main__ import main
from tests.compare import assert_same_rows


def test_writes_report_and_rejects_existing_output_path(spark, small_dir, tmp_path):
    output = str(tmp_path / "report")
    main(["benchmark_overlap", small_dir, output])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["nearest_vectors", small_dir, output])
    assert_same_rows(
        spark.read.parquet(output).collect(),
        jobs.benchmark_overlap(spark, small_dir).collect(),
    )


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= {
        report.__name__ for report in jobs.REPORTS
    }
