"""Lightweight model jobs for smoke-testing a dataset or a cluster in minutes.

These train on all samples, but with fewer units, trees, epochs and candidates. The jobs of the same
names in ``marketframe.plans`` use full-size settings and accept the same additional arguments.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketframe.models.automl import Selection
from marketframe.models.settings import (
    Boosting,
    Feedforward,
    Forest,
    Recurrent,
    SubsampledBoosting,
)
from marketframe.models.tuning import Search
from marketframe.plans import runs, searches, streams, training
from marketframe.runs.automl import AutomlConfig
from marketframe.runs.sequence import SequenceConfig

FOREST = Forest(trees=8, depth=6, feature_share=0.2)
BOOSTING = Boosting(trees=4, depth=4, learning_rate=0.3)
SUBSAMPLED = SubsampledBoosting(trees=4, depth=4, learning_rate=0.3)
FEEDFORWARD = Feedforward(
    units=32, layers=1, batch_size=64, epochs=4, learning_rate=0.002
)
PER_SYMBOL = Feedforward(
    units=16, layers=1, batch_size=32, epochs=5, learning_rate=0.003
)
RECURRENT = Recurrent(
    units=8, batch_size=128, epochs=4, dropout_rate=0.1, learning_rate=0.01
)
EARLY_STOPPING_RECURRENT = replace(RECURRENT, epochs=10)

GRID_SEARCH = Search(
    "grid",
    {"units": (4, 8), "batch_size": (128,), "epochs": (3,), "dropout_rate": (0.0, 0.3)},
    folds=2,
    base=RECURRENT,
)
SMALL_GRID = {
    "units": (4, 8),
    "batch_size": (64, 128),
    "epochs": (2, 3),
    "dropout_rate": (0.0, 0.3),
}
RANDOM_SEARCH = Search("random", SMALL_GRID, folds=2, budget=4, base=RECURRENT)
BAYESIAN_SEARCH = Search(
    "bayesian", SMALL_GRID, folds=2, budget=8, stride=2, base=RECURRENT
)

SELECTION = Selection(
    max_models=4,
    folds=2,
    spaces={
        "forest": {"trees": (5,), "depth": (5, 6), "feature_share": (0.15, 0.2)},
        "boosting": {"trees": (3,), "depth": (3, 4), "learning_rate": (0.3, 0.4)},
        "subsampled_boosting": {
            "trees": (3,),
            "depth": (3, 4),
            "learning_rate": (0.3, 0.4),
        },
        "feedforward": {
            "units": (24, 32),
            "layers": (1,),
            "batch_size": (64,),
            "epochs": (3, 4),
        },
    },
)

SEQUENCE_RUN = SequenceConfig(
    search=Search("grid", {"units": (4, 8)}, folds=2, base=RECURRENT)
)
AUTOML_RUN = AutomlConfig(selection=SELECTION)


def random_forest_predictions(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Predict with a random forest of eight trees of depth 6."""
    return training.random_forest_predictions(
        spark, data_dir, setting=FOREST, **options
    )


def boosted_trees_predictions(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Predict with four boosted trees of depth 4."""
    return training.boosted_trees_predictions(
        spark, data_dir, setting=BOOSTING, **options
    )


def subsampled_boosting_predictions(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Predict with four boosted trees of depth 4, trained with subsampling."""
    return training.subsampled_boosting_predictions(
        spark, data_dir, setting=SUBSAMPLED, **options
    )


def feedforward_predictions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict with a one-layer, 32-unit feedforward network trained for four epochs."""
    return training.feedforward_predictions(
        spark, data_dir, setting=FEEDFORWARD, **options
    )


def sequence_model_predictions(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Predict with an 8-unit recurrent network trained for up to four epochs."""
    return training.sequence_model_predictions(
        spark, data_dir, setting=RECURRENT, **options
    )


def sequence_training_history(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Train an 8-unit recurrent network for up to ten epochs and return its training history."""
    return training.sequence_training_history(
        spark, data_dir, setting=EARLY_STOPPING_RECURRENT, **options
    )


def kfold_sequence_models(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Train an 8-unit recurrent network per fold for up to four epochs."""
    return training.kfold_sequence_models(spark, data_dir, setting=RECURRENT, **options)


def walk_forward_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run a walk-forward backtest with a one-layer, 32-unit feedforward network per fold."""
    return training.walk_forward_backtest(
        spark, data_dir, setting=FEEDFORWARD, **options
    )


def per_symbol_models(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Train a one-layer, 16-unit feedforward network per symbol."""
    return training.per_symbol_models(spark, data_dir, setting=PER_SYMBOL, **options)


def saved_model_scoring(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score with a saved one-layer, 32-unit feedforward network."""
    return training.saved_model_scoring(spark, data_dir, setting=FEEDFORWARD, **options)


def sample_prediction_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check sample predictions from a one-layer, 32-unit feedforward network."""
    return training.sample_prediction_check(
        spark, data_dir, setting=FEEDFORWARD, **options
    )


def next_open_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast the next opening price with an 8-unit recurrent network."""
    return training.next_open_forecast(spark, data_dir, setting=RECURRENT, **options)


def multi_horizon_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast multiple horizons with an 8-unit recurrent network."""
    return training.multi_horizon_forecast(
        spark, data_dir, setting=RECURRENT, **options
    )


def stream_model_scoring(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score a stream with an 8-unit recurrent network."""
    return streams.stream_model_scoring(spark, data_dir, setting=RECURRENT, **options)


def automl_leaderboard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank one small candidate per model family using two-fold cross-validation."""
    return searches.automl_leaderboard(spark, data_dir, selection=SELECTION, **options)


def grid_search(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Evaluate a grid of four hyperparameter combinations on two folds."""
    return searches.grid_search(spark, data_dir, search=GRID_SEARCH, **options)


def random_search(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sample four of 16 hyperparameter combinations and evaluate them on two folds."""
    return searches.random_search(spark, data_dir, search=RANDOM_SEARCH, **options)


def bayesian_search(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Evaluate two of 16 candidates at random, then run three Bayesian rounds of two each."""
    return searches.bayesian_search(spark, data_dir, search=BAYESIAN_SEARCH, **options)


def sequence_forecast_run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the sequence forecasting pipeline with a grid search over four and eight units."""
    return runs.sequence_forecast_run(spark, data_dir, config=SEQUENCE_RUN, **options)


def automl_forecast_run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the AutoML forecasting pipeline with four small candidates."""
    return runs.automl_forecast_run(spark, data_dir, config=AUTOML_RUN, **options)


def automl_scoring_run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run AutoML scoring, selecting from four small candidates if an initial run is needed."""
    return runs.automl_scoring_run(spark, data_dir, config=AUTOML_RUN, **options)


def score_only_run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score with the model that a previous run selects from four small candidates."""
    return runs.score_only_run(spark, data_dir, config=AUTOML_RUN, **options)


def automl_run_restart(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the AutoML restart job with four small candidates."""
    return runs.automl_run_restart(spark, data_dir, config=AUTOML_RUN, **options)
