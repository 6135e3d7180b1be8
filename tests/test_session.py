"""Tests for shared directory cleanup on application exit."""

import subprocess
import sys
from pathlib import Path

APPLICATION_SCRIPT = """
import sys
from riskflow.session import build_session, write_through

spark = build_session("local[1]", {"spark.checkpoint.dir": sys.argv[1]})
write_through(spark.range(3)).write.parquet(f"{sys.argv[1]}/result")
"""


def test_application_exit_deletes_intermediate_tables_and_keeps_results(tmp_path):
    # The JVM inherits the output pipes, so subprocess.run also waits for it to exit.
    command = [sys.executable, "-c", APPLICATION_SCRIPT, tmp_path.as_uri()]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=300,
    )
    assert list((tmp_path / "riskflow").iterdir()) == []
    assert list((tmp_path / "result").glob("*.parquet"))
