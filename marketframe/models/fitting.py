"""Fit and load models of any family. All symbols share one model but are scaled separately."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from marketframe.models.base import METADATA_FILE, FitSpec, Model, ScoringSpec
from marketframe.models.neural import NetworkModel, fit_networks
from marketframe.models.settings import (
    NetworkSetting,
    Setting,
    TreeSetting,
    setting_from_dict,
)
from marketframe.models.trees import TreeModel, fit_trees
from marketframe.operators.splits import TRAIN, in_split
from marketframe.operators.windows import Samples, WindowShape
from marketframe.sources import files

# Early stopping: end training after this many consecutive epochs without a lower validation loss.
PATIENCE = 2


def fit_all(samples: Samples, specs: Sequence[FitSpec]) -> list[Model]:
    """Fit one model per spec on samples with assigned folds, sharing data passes and caches."""
    models = {}
    for setting_cls, fit_fn in (
        (TreeSetting, fit_trees),
        (NetworkSetting, fit_networks),
    ):
        if family_specs := [
            spec for spec in specs if isinstance(spec.setting, setting_cls)
        ]:
            models |= zip(family_specs, fit_fn(samples, family_specs))
    return [models[spec] for spec in specs]


def fit_model(samples: Samples, setting: Setting, patience: int | None = None) -> Model:
    """Fit one model on the 'train' split.

    If ``patience`` is set, networks use the remaining samples as a validation set for early
    stopping. Those samples do not otherwise affect training.
    """
    if patience is None:
        return fit_all(samples.training().with_fold(lit(0)), [FitSpec(setting, (0,))])[
            0
        ]
    with_folds = samples.with_fold(when(in_split(TRAIN), 0).otherwise(1))
    return fit_all(
        with_folds, [FitSpec(setting, (0,), valid_fold=1, patience=patience)]
    )[0]


def build_kfold_specs(
    setting: Setting, n_folds: int, patience: int | None = None
) -> list[FitSpec]:
    """Build one spec per validation fold, training on all other folds."""
    return [
        FitSpec(
            setting,
            tuple(other for other in range(n_folds) if other != fold),
            fold,
            patience,
        )
        for fold in range(n_folds)
    ]


def build_expanding_specs(setting: Setting, n_folds: int) -> list[FitSpec]:
    """Build one spec per expanding-window fold, training on all earlier data."""
    return [FitSpec(setting, tuple(range(-1, fold)), fold) for fold in range(n_folds)]


def fit_per_fold(samples: Samples, specs: Sequence[FitSpec]) -> dict[int, Model]:
    """Fit the specs for one setting and return the models keyed by validation fold."""
    return {
        spec.valid_fold: model for spec, model in zip(specs, fit_all(samples, specs))
    }


def predict_all(samples: Samples, specs: Sequence[ScoringSpec]) -> DataFrame:
    """Return one row per sample with predictions from multiple models, in a single pass."""
    return Model.add_predictions(samples, specs)


def predict_out_of_fold(samples: Samples, models: Mapping[int, Model]) -> DataFrame:
    """Return predictions for the given folds, scoring each with the model that held it out."""
    specs = [ScoringSpec("prediction", model, fold) for fold, model in models.items()]
    return predict_all(samples, specs).filter(col("fold").isin(list(models)))


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model saved by :meth:`Model.save`."""
    metadata = files.read_json(spark, f"{folder}/{METADATA_FILE}")
    setting = setting_from_dict(metadata["setting"])
    features = tuple(metadata["features"])
    horizons = metadata.get("horizons", 1)
    shape = WindowShape(metadata["steps"], features, horizons)
    model_cls = TreeModel if isinstance(setting, TreeSetting) else NetworkModel
    return model_cls.load(spark, folder, setting, shape)
