"""Tests for the corpus jobs CLI."""

import pytest
from pyspark.errors import AnalysisException

from glyphtide.llm import cli, jobs
from tests.compare import assert_same_rows, to_tuples


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_writes_full_result_and_fails_if_output_exists(spark, small_tables, tmp_path):
    output_path = f"{tmp_path}/licenses"
    args = ["license_scan", "--data-dir", small_tables, "--output", output_path]
    cli.main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args)
    assert_same_rows(
        spark.read.parquet(output_path),
        to_tuples(jobs.license_scan(spark, small_tables)),
    )
