"""Test training and search jobs on a small dataset: sample counts, invariants and holdout accuracy."""

import inspect
import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from marketframe import quick
from marketframe.models.fitting import load_model
from marketframe.models.neural import fit_on_shards
from marketframe.operators.samples import TrainingSet
from marketframe.plans import features_sql, samples_sql, searches
from tests.builders import collect_sorted_rows
from tests.compare import run_sql

KEY_COLUMNS = ["symbol", "bar_date"]


@pytest.fixture(scope="module")
def expected(market) -> dict[str, pd.DataFrame]:
    queries = {
        "sequence": samples_sql.SEQUENCE_SAMPLES,
        "tabular": samples_sql.AUTOML_SAMPLES,
        "features": features_sql.SEQUENCE_FEATURES,
        "targets": features_sql.AUTOML_FEATURES,
    }
    return {
        name: to_sorted_pandas(run_sql(sql, market)) for name, sql in queries.items()
    }


def to_sorted_pandas(table) -> pd.DataFrame:
    return table.to_pandas().sort_values(KEY_COLUMNS, ignore_index=True)


def get_train_split(samples: pd.DataFrame) -> pd.DataFrame:
    return samples[samples.split_name == "train"].reset_index(drop=True)


def assert_scores(
    result: pd.DataFrame, samples: pd.DataFrame, group_column: str
) -> None:
    """Assert that the result has exactly these samples and a lower MSE than predicting 0 in each group."""
    assert result[KEY_COLUMNS].equals(samples[KEY_COLUMNS])
    np.testing.assert_allclose(result.label, samples.label, atol=1e-9)
    assert np.isfinite(result.prediction).all()
    for _, group in result.groupby(group_column):
        assert ((group.prediction - group.label) ** 2).mean() < (group.label**2).mean()


@pytest.mark.parametrize(
    "job",
    [
        quick.random_forest_predictions,
        quick.boosted_trees_predictions,
        quick.subsampled_boosting_predictions,
        quick.feedforward_predictions,
        quick.per_symbol_models,
    ],
)
def test_tabular_models_beat_mean_baseline_on_both_splits(spark, market, expected, job):
    assert_scores(
        to_sorted_pandas(job(spark, market).toArrow()),
        expected["tabular"],
        "split_name",
    )


def test_training_loss_decreases_and_covers_all_samples(spark, market, expected):
    history = quick.sequence_training_history(spark, market).toArrow().to_pandas()
    counts = expected["sequence"].split_name.value_counts()
    assert list(history.epoch) == list(range(len(history)))
    assert set(zip(history.train_samples, history.valid_samples)) == {
        (counts.train, counts.test)
    }
    assert history.improved.equals(
        history.val_loss < history.val_loss.cummin().shift(fill_value=np.inf)
    )
    assert len(history) == 10 or not history.improved[-2:].any()
    assert 0 < history.loss.iloc[-1] < history.loss.iloc[0]


def test_kfold_holds_out_each_training_sample_once(spark, market, expected, tmp_path):
    result = to_sorted_pandas(
        quick.kfold_sequence_models(spark, market, store_dir=str(tmp_path)).toArrow()
    )
    assert_scores(result, get_train_split(expected["sequence"]), "fold")
    assert all(
        rows.fold.sum() == len(rows) // 2 for _, rows in result.groupby("symbol")
    )
    for fold in (0, 1):
        last_epoch = load_model(spark, f"{tmp_path}/fold_{fold}").epochs[-1]
        assert last_epoch.train_samples == (result.fold != fold).sum()


def test_walk_forward_backtest_predicts_last_ten_blocks(spark, market, expected):
    result = to_sorted_pandas(quick.walk_forward_backtest(spark, market).toArrow())
    by_symbol = [
        rows for _, rows in get_train_split(expected["tabular"]).groupby("symbol")
    ]
    block_sizes = [len(rows) // 11 for rows in by_symbol]
    tails = [rows.tail(10 * size) for rows, size in zip(by_symbol, block_sizes)]
    validation_samples = pd.concat(tails, ignore_index=True)
    assert_scores(result.assign(everything=1), validation_samples, "everything")
    assert list(result.fold) == [
        fold for size in block_sizes for fold in np.repeat(range(10), size)
    ]


def test_prediction_check_passes_for_valid_model(spark, market, expected):
    counts = expected["tabular"].groupby("symbol").size()
    report = quick.sample_prediction_check(spark, market)
    assert collect_sorted_rows(report) == [
        (symbol, count, 0, 0, 0) for symbol, count in counts.items()
    ]


def test_prediction_check_counts_windows_with_missing_values(
    spark, market, expected, monkeypatch
):
    wave_samples = get_train_split(expected["tabular"]).query("symbol == 'WAVE'")
    is_corrupt_row = (col("symbol") == "WAVE") & (
        col("bar_date") == wave_samples.bar_date.iloc[50]
    )
    original_scaled = TrainingSet.scaled
    overrides = {"volume": when(~is_corrupt_row, col("volume"))}
    monkeypatch.setattr(
        TrainingSet, "scaled", lambda data: original_scaled(data).withColumns(overrides)
    )
    report = quick.sample_prediction_check(spark, market).drop("n_samples")
    assert collect_sorted_rows(report) == [
        ("O'Ñ.B", 0, 0, 0),
        ("WAVE", 21, 21, 0),
        ("^IDX=F", 0, 0, 0),
    ]


def test_next_open_forecast_uses_latest_rows(spark, market, expected):
    result = quick.next_open_forecast(spark, market).collect()
    assert {row.symbol for row in result} == set(expected["sequence"].symbol)
    for row in result:
        latest_rows = expected["features"][
            expected["features"].symbol == row.symbol
        ].tail(21)
        assert (row.window_start, row.window_end) == (
            latest_rows.bar_date.min(),
            latest_rows.bar_date.max(),
        )
        assert row.last_close == latest_rows.close_price.iloc[-1]
        assert row.forecast_open == pytest.approx(row.last_close, rel=0.25)


@pytest.mark.parametrize(
    ("job", "tried"),
    [(quick.grid_search, 4), (quick.random_search, 4), (quick.bayesian_search, 8)],
)
def test_hyperparameter_search_scores_trials_and_saves_best(
    spark, market, expected, tmp_path, job, tried
):
    trials = job(spark, market, store_dir=str(tmp_path)).toArrow().to_pandas()
    counts = get_train_split(expected["sequence"]).symbol.value_counts()
    trials_by_params = trials.groupby(list(searches.HYPERPARAM_COLUMNS))
    assert trials_by_params.fold.apply(sorted).tolist() == [[0, 1]] * tried
    assert (trials.valid_samples == (counts // 3).sum()).all()
    assert (
        trials.train_samples == counts.sum() - (2 - trials.fold) * trials.valid_samples
    ).all()
    assert (trials.score <= 1).all()
    np.testing.assert_allclose(
        trials.mean_score, trials_by_params.score.transform("mean")
    )
    assert trials.is_best.equals(trials.mean_score == trials.mean_score.max())
    [saved] = [json.loads(path.read_text()) for path in tmp_path.glob("*/best/*.json")]
    assert all(
        saved[name] == trials[trials.is_best][name].iloc[0]
        for name in searches.HYPERPARAM_COLUMNS
    )
