"""End-to-end tests for the job and its output files."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import numpy as np
import pytest

from lotwatch.__main__ import main
from lotwatch.features.columns import PIN
from lotwatch.model.risk import RiskModel


def read_rows(path: Path | str) -> list[dict]:
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def visible_files(directory: Path | str) -> list[str]:
    return sorted(path.name for path in Path(directory).glob("[!.]*"))


@pytest.fixture(scope="module")
def village(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_cli_runs_job_and_writes_outputs(spark, village, tmp_path, capsys):
    main(
        [
            village,
            str(tmp_path),
            "--trees",
            "7",
            "--snapshot-year",
            "2022",
            "--save-model",
            f"{tmp_path}/model.json",
        ]
    )
    assert (
        json.loads((tmp_path / "metrics.json").read_text())["outcome_start"]
        == "2023-01-01"
    )
    assert len(RiskModel.load(spark, f"{tmp_path}/model.json").ensemble.value) == 7
    assert read_rows(tmp_path / "top500.csv")[0][PIN] in capsys.readouterr().out
