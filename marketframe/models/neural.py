"""Data-parallel training of the recurrent and feed-forward models, with early stopping.

Multiple fits, such as the settings and folds of a hyperparameter search, share each pass over the
samples.
"""

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketframe.models.base import FitSpec, Model
from marketframe.models.networks import Dense, Network, StackedLstm
from marketframe.models.settings import NetworkSetting, Recurrent
from marketframe.models.shards import Learner, ShardedDataset, ValidationResult, sharded
from marketframe.operators.windows import Samples, WindowShape
from marketframe.sources import files
from marketframe.workspace import create_small_dataframe

# Fits are batched into one pass until their total weight count reaches this. It limits how much
# data is broadcast and collected.
WEIGHTS_PER_PASS = 1_000_000

HISTORY_SCHEMA = (
    "epoch int, train_samples bigint, valid_samples bigint, loss double, val_loss double, "
    "val_r2 double, improved boolean"
)


class EpochMetrics(NamedTuple):
    """Metrics for one epoch. Losses are mean squared errors plus the weight penalty."""

    epoch: int
    train_samples: int
    loss: float
    valid_samples: int = 0
    val_loss: float | None = None
    val_r2: float | None = None
    improved: bool = False


@dataclass(frozen=True, eq=False)
class NetworkModel(Model):
    """A trained network with the weights from its final epoch."""

    weights: np.ndarray
    epochs: Sequence[EpochMetrics]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        setting: NetworkSetting,
        shape: WindowShape,
    ) -> "NetworkModel":
        """Load the weights and training history written by ``save``."""
        weights = np.load(io.BytesIO(files.read(spark, f"{model_dir}/weights.npy")))
        history = files.read_json(spark, f"{model_dir}/history.json")["epochs"]
        return cls(
            setting, shape, weights, [EpochMetrics(**epoch) for epoch in history]
        )

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the training history, one row per epoch."""
        return create_small_dataframe(
            spark, map(EpochMetrics._asdict, self.epochs), HISTORY_SCHEMA
        )

    def _predictor(self) -> tuple[Network, np.ndarray]:
        return build_network(self.setting, self.shape), self.weights

    def _save_parameters(self, spark: SparkSession, model_dir: str) -> None:
        buffer = io.BytesIO()
        np.save(buffer, self.weights)
        files.create(spark, f"{model_dir}/weights.npy", buffer.getvalue())
        history = {"epochs": [epoch._asdict() for epoch in self.epochs]}
        files.create_json(spark, f"{model_dir}/history.json", history)


def build_network(setting: NetworkSetting, shape: WindowShape) -> Network:
    """Build the network architecture specified by ``setting``."""
    num_features = len(shape.features)
    if isinstance(setting, Recurrent):
        regularization = setting.dropout_rate, setting.weight_penalty
        return StackedLstm(num_features, setting.units, *regularization, shape.horizons)
    return Dense(
        (shape.steps * num_features, *[setting.units] * setting.layers, shape.horizons)
    )


def fit_networks(samples: Samples, fits: Sequence[FitSpec]) -> list[NetworkModel]:
    """Train a model per fit. Fits with the same shard size share a cached copy of the samples."""
    models = {}
    for shard_size in sorted({fit.setting.shard_samples for fit in fits}):
        matching_fits = [fit for fit in fits if fit.setting.shard_samples == shard_size]
        with sharded(samples, shard_size) as shards:
            models |= zip(matching_fits, fit_on_shards(shards, matching_fits))
    return [models[fit] for fit in fits]


def fit_on_shards(
    shards: ShardedDataset, fits: Sequence[FitSpec]
) -> Iterator[NetworkModel]:
    """Train and yield models in order, so a large search need not keep all weights in memory."""
    shape, runs = shards.shape, []
    for index, fit in enumerate(fits, start=1):
        runs.append(_TrainingRun(fit, _build_learner(fit, shape)))
        num_weights = sum(run.learner.state.shape[1] for run in runs)
        if num_weights >= WEIGHTS_PER_PASS or index == len(fits):
            _train_group(shards, runs)
            for trained in runs:
                yield NetworkModel(
                    trained.fit.setting, shape, trained.learner.state[0], trained.epochs
                )
            runs = []


@dataclass
class _TrainingRun:
    fit: FitSpec
    learner: Learner
    epochs: list[EpochMetrics] = field(default_factory=list)

    def has_run_out(self) -> bool:
        return len(self.epochs) == self.fit.setting.epochs

    def has_stalled(self) -> bool:
        patience = self.fit.patience
        if (
            patience is None
            or len(self.epochs) < patience
            or not self.epochs[-1].valid_samples
        ):
            return False
        return not any(epoch.improved for epoch in self.epochs[-patience:])

    def needs_validation(self) -> bool:
        is_validation_epoch = self.fit.patience is not None or self.has_run_out()
        return is_validation_epoch and self.fit.valid_fold is not None

    def record(self, result: ValidationResult) -> None:
        best_loss = min(
            (epoch.val_loss for epoch in self.epochs if epoch.improved),
            default=math.inf,
        )
        self.epochs[-1] = self.epochs[-1]._replace(
            valid_samples=result.samples,
            val_loss=result.loss,
            val_r2=result.r2,
            improved=result.loss is not None and result.loss < best_loss,
        )


def _build_learner(fit: FitSpec, shape: WindowShape) -> Learner:
    setting = fit.setting
    network = build_network(fit.setting, shape)
    return Learner(
        network,
        network.initial_state(np.random.default_rng(setting.seed)),
        setting.batch_size,
        setting.learning_rate,
        setting.seed,
        fit.train_folds,
        fit.valid_fold,
    )


def _train_group(shards: ShardedDataset, runs: Sequence[_TrainingRun]) -> None:
    while active_runs := [r for r in runs if not (r.has_run_out() or r.has_stalled())]:
        losses = shards.train_epoch([r.learner for r in active_runs])
        for run, (num_samples, loss) in zip(active_runs, losses):
            run.epochs.append(EpochMetrics(len(run.epochs), num_samples, loss))
        if runs_to_validate := [r for r in active_runs if r.needs_validation()]:
            results = shards.validate([r.learner for r in runs_to_validate])
            for run, result in zip(runs_to_validate, results):
                run.record(result)
