"""Jobs for tabular model selection and recurrent model hyperparameter tuning."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.models.automl import Selection, select_model
from marketframe.models.tuning import Search, run_search
from marketframe.presets import AUTOML, SEQUENCE
from marketframe.runs.inputs import MarketData
from marketframe.workspace import new_folder, temporary_stages

HYPERPARAM_COLUMNS = ("units", "batch_size", "epochs", "dropout_rate")
FOLD_SIZE_COLUMNS = ("train_samples", "valid_samples")
SCORE_COLUMNS = ("score", "mean_score", "is_best")


def automl_leaderboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Cross-validate and rank candidates from the four tabular model families; save the best."""
    with temporary_stages(spark):
        dataset = MarketData(data_dir).training_set(spark, AUTOML)
        _, leaderboard = select_model(
            dataset, selection, store_dir or new_folder(spark, "selection")
        )
    return leaderboard.drop("candidate_id")


def grid_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    search: Search = Search("grid"),
) -> DataFrame:
    """Evaluate the full hyperparameter grid on expanding-window folds and save the best."""
    trials = _run_sequence_search(spark, data_dir, store_dir, search)
    return trials.select(
        "candidate_id", "fold", *HYPERPARAM_COLUMNS, *FOLD_SIZE_COLUMNS, *SCORE_COLUMNS
    )


def random_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    search: Search = Search("random"),
) -> DataFrame:
    """Evaluate hyperparameters sampled from a grid without replacement and save the best."""
    trials = _run_sequence_search(spark, data_dir, store_dir, search)
    return trials.select(
        "draw_no", "fold", *FOLD_SIZE_COLUMNS, *HYPERPARAM_COLUMNS, *SCORE_COLUMNS
    )


def bayesian_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    search: Search = Search("bayesian"),
) -> DataFrame:
    """Evaluate hyperparameters proposed by Bayesian optimization and save the best."""
    return _run_sequence_search(spark, data_dir, store_dir, search)


def _run_sequence_search(
    spark: SparkSession, data_dir: str, store_dir: str | None, search: Search
) -> DataFrame:
    with temporary_stages(spark):
        dataset = MarketData(data_dir).training_set(spark, SEQUENCE)
        return run_search(
            dataset, search, store_dir or new_folder(spark, "search")
        ).trials(spark)
