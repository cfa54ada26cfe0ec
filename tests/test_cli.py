import os
import subprocess
import sys
from pathlib import Path

import pytest

from deckstrata import cli
from deckstrata.plans.gold import GOLD_TABLES
from tests.support.compare import values
from tests.support.source import make_landing_folder


def test_stopped_run_resumes_in_new_process(tmp_path):
    def run_cli(*args):
        return subprocess.run(
            [
                sys.executable,
                "-m",
                "deckstrata",
                *args,
                "--root",
                "lake",
                "--run-id",
                "june",
            ],
            cwd=tmp_path,
            env=os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[2])},
            capture_output=True,
            text=True,
            timeout=600,
        )

    make_landing_folder(tmp_path / "landing")
    partial_run = run_cli("medallion", "--landing", "landing", "--stop-after", "silver")
    assert partial_run.returncode == 0, partial_run.stderr
    resumed_run = run_cli("daily", "--landing", "nowhere")
    assert resumed_run.returncode == 0, resumed_run.stderr
    assert len(list((tmp_path / "lake" / "warehouse_gold").iterdir())) == len(
        GOLD_TABLES
    )
