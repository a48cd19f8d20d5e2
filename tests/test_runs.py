"""Tests for the two end-to-end pipelines and the CLI."""

import json
import shutil
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from marketframe import cli, quick
from marketframe.presets import SEQUENCE
from marketframe.runs.inputs import MarketData
from tests.builders import day, collect_sorted_rows
from tests.compare import run_sql

SINGLE_NETWORK_CONFIG = {
    "max_models": 1,
    "folds": 2,
    "spaces": {"feedforward": {"epochs": [1]}},
}


def samples_with_prices(
    market: str, samples_query: str, features_query: str
) -> pd.DataFrame:
    keys = (
        run_sql(samples_query, market)
        .select(["symbol", "bar_date", "split_name"])
        .to_pandas()
    )
    return keys.merge(run_sql(features_query, market).to_pandas()).sort_values(
        "bar_date"
    )


def test_cli_lists_and_runs_jobs(spark, market, tmp_path, capsys):
    cli.main(["list"])
    assert "running_vwap: The volume-weighted mean close" in capsys.readouterr().out
    cli.main(
        ["job", "series_extent", "--data", market, "--output", str(tmp_path / "extent")]
    )
    assert spark.read.parquet(str(tmp_path / "extent")).count() == 9


def test_cli_job_accepts_config_symbols_and_dates(spark, market, tmp_path):
    argv = ["job", "sequence_training_history", "--data", market, "--symbols", "WAVE"]
    argv += [
        "--end",
        "2022-07-01",
        "--config",
        json.dumps({"setting": {"units": 2, "epochs": 2}}),
    ]
    with pytest.raises(SystemExit, match="needs --store"):
        cli.main(argv)
    cli.main(
        [
            *argv,
            "--store",
            str(tmp_path / "model"),
            "--output",
            str(tmp_path / "losses"),
        ]
    )
    samples = (
        MarketData(market, ["WAVE"], end=day(179))
        .training_set(spark, SEQUENCE)
        .samples()
    )
    train_count = samples.training().frame().count()
    losses = spark.read.parquet(str(tmp_path / "losses"))
    assert collect_sorted_rows(losses, "epoch", "train_samples") == [
        (0, train_count),
        (1, train_count),
    ]
