"""Base class for fitted models, and specifications for fitting and scoring."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketframe.models.settings import Setting
from marketframe.models.windowing import Predictor, score_windows
from marketframe.operators.windows import Samples, WindowShape
from marketframe.sources import files

METADATA_FILE = "model.json"


@dataclass(frozen=True)
class FitSpec:
    """Hyperparameters and folds for fitting one model."""

    setting: Setting
    train_folds: tuple[int, ...]
    # Networks validate on this fold and stop early after `patience` epochs without a lower loss.
    valid_fold: int | None = None
    patience: int | None = None


class ScoringSpec(NamedTuple):
    """An output column, the model that fills it, and the fold to score (default: all samples)."""

    column: str
    model: "Model"
    fold: int | None = None


@dataclass(frozen=True, eq=False)
class Model(ABC):
    """A fitted regressor over look-back windows of a fixed shape."""

    setting: Setting
    shape: WindowShape

    def predict(self, samples: Samples, column: str = "prediction") -> DataFrame:
        """Return one row per sample with its prediction, in scaled units."""
        return self.add_predictions(samples, [ScoringSpec(column, self)])

    @staticmethod
    def add_predictions(samples: Samples, specs: Sequence[ScoringSpec]) -> DataFrame:
        """Apply multiple models of any family in a single pass, returning one row per sample."""
        for _, model, _ in specs:
            if model.shape != samples.shape:
                raise ValueError(f"The model needs {model.shape}, not {samples.shape}")
        predictors = [
            (column, *model._predictor(), fold) for column, model, fold in specs
        ]
        return score_windows(samples, predictors)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. Metadata is written last as a completion marker."""
        self._save_parameters(spark, folder)
        metadata = {"setting": self.setting.to_dict(), **self.shape._asdict()}
        files.create_json(spark, f"{folder}/{METADATA_FILE}", metadata)

    @abstractmethod
    def _predictor(self) -> tuple[Predictor, np.ndarray]: ...

    @abstractmethod
    def _save_parameters(self, spark: SparkSession, folder: str) -> None: ...
