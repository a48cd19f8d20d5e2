"""Tests for tuning trial logs, saved hyperparameters and early stopping."""

import pytest

from marketframe.operators import series, trials
from marketframe.sources.landed import SCHEMAS
from marketframe.tables.best_settings import resolve_hyperparams
from tests.builders import NAN, collect_sorted_rows


@pytest.fixture
def logged(frame):
    """Build grid search trials for run 1 from (units, optimizer, fold, score), oldest first."""

    def build_trials_df(*rows: tuple):
        attempts = [
            (n, 1, "grid", row[0], 16, 50, 0.0, *row[1:]) for n, row in enumerate(rows)
        ]
        return frame(SCHEMAS["tuning_trials"], attempts)

    return build_trials_df


@pytest.fixture(params=["whole", "split"])
def either_layout(request, monkeypatch):
    monkeypatch.setattr(
        series, "WHOLE_SERIES_ROWS", 100 if request.param == "whole" else 0
    )


def test_leaderboard_uses_latest_attempt_and_breaks_ties_by_smaller_hyperparams(
    logged, either_layout
):
    attempts = [
        (9, "adam", 0, 0.1),
        (9, "Adam", 1, 0.7),
        (5, "adam", 0, 0.7),
        (5, "adam", 1, NAN),
    ]
    attempts += [(5, "ADAM", 1, 0.1), (5, "adam", 2, 9.0)]
    attempts += [(7, "adam", 0, 1.0), (7, "adam", 1, 1.0), (7, "adam", 1, None)]
    ranked_df = trials.leaderboard(logged(*attempts), folds=2)
    assert collect_sorted_rows(ranked_df, "setting_rank", "units", "optimizer") == [
        (1, 5, "adam"),
        (2, 9, "adam"),
    ]


def test_pending_fits_are_failed_or_not_run(logged):
    grid = {
        "units": (5, 9),
        "batch_size": (16,),
        "epochs": (50,),
        "dropout_rate": (0.0,),
    }
    trials_df = logged(
        (5, "Adam", 0, 0.5),
        (5, "adam", 1, NAN),
        (9, "sgd", 0, 0.5),
        (9, "adam", 1, 0.5),
    )
    pending_df = trials.find_pending_fits(
        trials_df, grid | {"optimizer": ("adam",)}, folds=2
    )
    expected = [(0, 1, 5, "failed"), (1, 0, 9, "not_run")]
    assert (
        collect_sorted_rows(pending_df, "candidate_id", "fold", "units", "fit_state")
        == expected
    )


def test_saved_best_hyperparams_are_reused_without_trial_logs(frame, store, logged):
    full_params_json = '{"units": 3, "batch_size": 4, "epochs": 5, "dropout_rate": 0, "optimizer": "Adam"}'
    run_params = [(1, '{"units": 3}'), (2, full_params_json), (3, None)]
    runs_df = frame("execution_id bigint, model_parameters string", run_params)
    expected = [
        (1, "searched", 8, 16, 50, 0, "adam"),
        (2, "stored", 3, 4, 5, 0, "adam"),
        (3, "none", None, None, None, None, None),
    ]
    trials_df = logged(*[(8, "Adam", fold, 0.5) for fold in range(10)])
    assert (
        collect_sorted_rows(resolve_hyperparams(store, runs_df, trials_df)) == expected
    )
    assert (
        collect_sorted_rows(resolve_hyperparams(store, runs_df, logged())) == expected
    )


def test_early_stopping_treats_equal_and_missing_losses_as_no_improvement(
    frame, either_layout
):
    loss_curves = {
        1: [5.0, 4.0, 4.0, 4.5, 3.0],
        2: [None, NAN, 1.0],
        3: [None, 2.0, 3.0, 1.0],
    }
    rows = [
        (run_id, 2 * n, 1.0, loss)
        for run_id, curve in loss_curves.items()
        for n, loss in enumerate(curve)
    ]
    truncated_df = trials.apply_early_stopping(frame(SCHEMAS["epoch_losses"], rows))
    assert collect_sorted_rows(
        truncated_df, "execution_id", "epoch", "improved", "best_val_loss", "stopped"
    ) == [
        (1, 0, True, 5, False),
        (1, 2, True, 4, False),
        (1, 4, False, 4, False),
        (1, 6, False, 4, True),
        (2, 0, False, None, False),
        (2, 2, False, None, True),
        (3, 0, False, None, False),
        (3, 2, True, 2, False),
        (3, 4, False, 2, False),
        (3, 6, True, 1, False),
    ]
