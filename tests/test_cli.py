"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import os

from cadence import __main__ as cli


def test_runs_a_job(tables_root, capsys, spark):
    assert cli.main(["tracks_per_period", os.path.join(tables_root, "sf0.001"), "--master", "local[2]"]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0
