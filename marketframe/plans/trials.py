"""Jobs that analyse the hyperparameter search and training logs of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.models.fitting import PATIENCE
from marketframe.models.tuning import GRID
from marketframe.operators import trials
from marketframe.presets import SEQUENCE
from marketframe.sources.landed import read_table
from marketframe.sources.run_logs import scan_losses, scan_runs
from marketframe.sources.store import Store
from marketframe.tables.best_settings import resolve_hyperparams


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each search's hyperparameter combinations by mean score across the ten folds."""
    return trials.leaderboard(read_table(spark, data_dir, "tuning_trials"))


def cached_best_settings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each sequence run's saved hyperparameters, or save and use its best search result."""
    runs = scan_runs(spark, data_dir, SEQUENCE)
    tuning_trials = read_table(spark, data_dir, "tuning_trials")
    return resolve_hyperparams(Store(spark, store_dir), runs, tuning_trials)


def pending_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending fits of interrupted grid searches."""
    return trials.find_pending_fits(
        read_table(spark, data_dir, "tuning_trials"), GRID
    ).drop("optimizer")


def early_stopping_cut(
    spark: SparkSession, data_dir: str, patience: int = PATIENCE
) -> DataFrame:
    """Truncate each training log at the epoch where early stopping would have triggered."""
    return trials.apply_early_stopping(scan_losses(spark, data_dir), patience)
