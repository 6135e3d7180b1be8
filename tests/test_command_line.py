"""Tests for listing and running jobs from the CLI."""

import pytest

from riskflow.cli import main
from riskflow.plans import JOBS


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_run_applies_options_and_writes_output(spark, small_dir, tmp_path):
    output = str(tmp_path / "requests")
    main(
        [
            "run",
            "loan_request_payloads",
            small_dir,
            "--option",
            "records_per_request=10",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).groupBy().max("n_records").first()[0] == 10


def test_run_rejects_unknown_option(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "roc_auc", small_dir, "--option", "depth=3"])
    assert "roc_auc takes no depth" in capsys.readouterr().err
