"""Tests for the command-line interface."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starspan.cli import main
from starspan.reports.item_text import search_items
from tests.support import assert_rows


def test_job_accepts_parameters_as_cli_options(spark, sample_dir, tmp_path):
    main(
        [
            "daily_backlog",
            sample_dir,
            "--through",
            "2024-01-15",
            "--save-to",
            f"{tmp_path}/out",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/out")
    assert saved_df.agg(F.max("report_date")).first()[0] == date(2024, 1, 15)


def test_list_parameters_accept_multiple_values(spark, sample_dir, tmp_path):
    options = ["--description-contains", "Printer", "laptop", "--subject-starts"]
    main(["search_items", sample_dir, "--save-to", f"{tmp_path}/out", *options])
    expected_df = search_items(spark, sample_dir, ["printer", "laptop"], [])
    assert expected_df.count() > 0
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected_df)


def test_job_writes_tables_to_output_dir(spark, sample_dir, tmp_path, capsys):
    main(
        [
            "derive_lookup",
            sample_dir,
            "--output-dir",
            str(tmp_path),
            "--run-time",
            "2020-06-01",
        ]
    )
    assert "2020-06-01 00:00:00" in capsys.readouterr().out
    assert (tmp_path / "raw_staff_role.parquet").is_dir()


def test_help_lists_available_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "load_warehouse" in capsys.readouterr().out
