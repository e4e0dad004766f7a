"""The command line runs jobs by name."""

import tempfile

from paddock import cli


def test_run_and_extract(spark, sf0001, capsys):
    cli.main(["run", "orphan_runs", "--data", sf0001])
    assert "kaisai_nen" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="paddock-cli-")
    cli.main(["extract", "--data", sf0001, "--out", out, "--years", "1960-2025"])
    printed = capsys.readouterr().out
    assert "races" in printed and "pedigree" in printed
