"""Process tuning and training logs: rank candidates, find pending fits, apply early stopping."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lag,
    least,
    lit,
    lower,
    min_by,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from marketframe.functions.numeric import finite_or_null, integer_divide
from marketframe.operators.latest import get_latest_rows
from marketframe.operators.series import (
    RunningAggregate,
    select_output_columns,
    choose_layout,
)

# Sequence-model hyperparameters and their types, in tie-breaking order.
HYPERPARAM_TYPES = {
    "units": "int",
    "batch_size": "int",
    "epochs": "int",
    "dropout_rate": "double",
    "optimizer": "string",
}
HYPERPARAM_COLUMNS = tuple(HYPERPARAM_TYPES)


def score_hyperparams(trials: DataFrame, folds: int = 10) -> DataFrame:
    """Compute ``mean_score`` per run and candidate whose latest attempt succeeded on every fold."""
    grouped_fits = _get_latest_attempts(trials, folds).groupBy(
        "execution_id", *HYPERPARAM_COLUMNS
    )
    # Each list has at most one score per fold. Sort before summing so equal scores tie exactly.
    scores_df = grouped_fits.agg(sort_array(collect_list("score")).alias("scores"))
    mean_score = (
        aggregate("scores", lit(0.0), lambda total, score: total + score) / folds
    )
    return (
        scores_df.filter(size("scores") == folds)
        .withColumn("mean_score", mean_score)
        .drop("scores")
    )


def leaderboard(trials: DataFrame, folds: int = 10) -> DataFrame:
    """Rank each run's fully scored candidates by descending mean score, starting at 1."""
    layout = choose_layout(
        trials, ["execution_id"], [desc("mean_score"), *HYPERPARAM_COLUMNS]
    )
    ranked_df = layout.running(
        score_hyperparams(trials, folds), {"setting_rank": RunningAggregate(lit(1))}
    )
    return ranked_df.select(
        "execution_id",
        col("setting_rank").cast("int"),
        *HYPERPARAM_COLUMNS,
        "mean_score",
    )


def select_best_hyperparams(trials: DataFrame, folds: int = 10) -> DataFrame:
    """Return each run's top :func:`leaderboard` candidate without sorting the candidates."""
    best_params = min_by(
        struct(*HYPERPARAM_COLUMNS), struct(-col("mean_score"), *HYPERPARAM_COLUMNS)
    )
    best_df = (
        score_hyperparams(trials, folds)
        .groupBy("execution_id")
        .agg(best_params.alias("best"))
    )
    return best_df.select("execution_id", "best.*")


def find_pending_fits(
    trials: DataFrame, grid: Mapping[str, Sequence], folds: int = 10
) -> DataFrame:
    """Return the pending fits of each logged grid search, marked 'failed' or 'not_run'.

    ``grid`` maps each hyperparameter to its values in ascending order; the last hyperparameter
    varies fastest in ``candidate_id``. Trials outside the grid are ignored.
    """
    grid_trials_df = trials.filter(col("tuner") == "grid")
    grid_size = math.prod(len(values) for values in grid.values())
    candidate_id = lit(0)
    param_columns = []
    stride = grid_size
    for name, values in grid.items():
        param_values = lit(list(values)).cast(f"array<{HYPERPARAM_TYPES[name]}>")
        stride //= len(values)
        candidate_id += (
            nullif(array_position(param_values, col(name)), lit(0)) - 1
        ) * stride
        index = integer_divide("candidate_id", stride) % len(values)
        param_columns.append(param_values[index.cast("int")].alias(name))
    attempted_df = _get_latest_attempts(grid_trials_df, folds).select(
        "execution_id",
        candidate_id.cast("int").alias("candidate_id"),
        "fold",
        when(col("score").isNull(), "failed").otherwise("done").alias("fit_state"),
    )
    expected_df = (
        grid_trials_df.select("execution_id")
        .distinct()
        .withColumn("candidate_id", explode(sequence(lit(0), lit(grid_size - 1))))
        .withColumn("fold", explode(sequence(lit(0), lit(folds - 1))))
    )
    join_keys = ["execution_id", "candidate_id", "fold"]
    states_df = expected_df.join(attempted_df, join_keys, "left").fillna(
        {"fit_state": "not_run"}
    )
    return states_df.filter(col("fit_state") != "done").select(
        *join_keys, *param_columns, "fit_state"
    )


def apply_early_stopping(
    history: DataFrame, patience: int = 2, keys: Sequence[str] = ("execution_id",)
) -> DataFrame:
    """Truncate each log after ``patience`` consecutive epochs without a new minimum ``val_loss``.

    Adds ``improved``, ``best_val_loss`` and ``stopped``, which marks the epoch that ends training.
    """
    if patience < 1:
        raise ValueError(f"patience must be at least 1, not {patience}")
    best_loss = col("best_val_loss")
    epoch = col("epoch")

    def build_stopping_flags(window: WindowSpec) -> dict[str, Column]:
        has_enough_epochs = lag(epoch, patience - 1).over(window).isNotNull()
        return {
            "improved": ~best_loss.eqNullSafe(lag(best_loss).over(window)),
            "stopped": has_enough_epochs
            & best_loss.eqNullSafe(lag(best_loss, patience).over(window)),
        }

    layout = choose_layout(history, keys, ["epoch"])
    running_min_loss = RunningAggregate(finite_or_null("val_loss"), F.min, least)
    epochs_df = layout.running(
        layout.prepare(history), {"best_val_loss": running_min_loss}
    )
    epochs_df = layout.trailing(epochs_df, patience, build_stopping_flags)
    first_stop_epoch = RunningAggregate(when(col("stopped"), epoch), F.min, least)
    epochs_df = layout.running(epochs_df, {"_stop": first_stop_epoch})
    truncated_df = epochs_df.filter(coalesce("_stop", epoch) == epoch)
    return select_output_columns(
        truncated_df, history, "improved", "best_val_loss", "stopped"
    )


def _get_latest_attempts(trials: DataFrame, folds: int) -> DataFrame:
    """Return each fit's latest trial. Its score is null if it failed, even after a success."""
    fit_keys = ["execution_id", *HYPERPARAM_COLUMNS, "fold"]
    attempts_df = trials.filter(col("fold").between(0, folds - 1)).withColumns(
        {"optimizer": lower("optimizer"), "score": finite_or_null("score")}
    )
    return get_latest_rows(
        attempts_df.select(*fit_keys, "trial_id", "score"), fit_keys, ["trial_id"]
    )
