"""Hyperparameter settings for each model family."""

import json
from dataclasses import asdict, dataclass
from typing import ClassVar


@dataclass(frozen=True, kw_only=True)
class Setting:
    """The complete training configuration for one model."""

    family: ClassVar[str]
    seed: int = 1

    def to_dict(self) -> dict:
        """Return the model family and hyperparameters as a JSON-serializable dict."""
        return {"family": self.family} | asdict(self)

    def to_json(self) -> str:
        """Serialize the result of :meth:`to_dict` to a JSON string."""
        return json.dumps(self.to_dict())


@dataclass(frozen=True, kw_only=True)
class TreeSetting(Setting):
    """An ensemble of regression trees, with each feature discretized into at most ``bins`` bins."""

    trees: int = 50
    depth: int = 5
    bins: int = 32

    def __post_init__(self) -> None:
        if self.trees < 1 or self.depth < 0 or self.bins < 2:
            raise ValueError("Need trees >= 1, depth >= 0 and bins >= 2")
        for name in ("feature_share", "row_share", "learning_rate"):
            if not 0 < getattr(self, name, 1) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")


@dataclass(frozen=True, kw_only=True)
class Forest(TreeSetting):
    """A random forest, which averages trees trained on randomly sampled rows and features."""

    family = "forest"
    depth: int = 10
    feature_share: float = 1 / 3


@dataclass(frozen=True, kw_only=True)
class Boosting(TreeSetting):
    """Gradient-boosted trees with squared error loss."""

    family = "boosting"
    learning_rate: float = 0.1


@dataclass(frozen=True, kw_only=True)
class SubsampledBoosting(Boosting):
    """Gradient boosting with per-tree row and feature subsampling and a minimum split gain."""

    family = "subsampled_boosting"
    row_share: float = 0.8
    feature_share: float = 0.5
    min_gain: float = 1e-5


@dataclass(frozen=True, kw_only=True)
class NetworkSetting(Setting):
    """A neural network trained with Adam on squared error loss."""

    batch_size: int = 32
    epochs: int = 10
    learning_rate: float = 0.001
    optimizer: str = "adam"
    # Minimum samples per shard. Shards train in parallel and their weights are averaged, so each
    # needs hundreds of batches per epoch to make progress.
    shard_samples: int = 25_600

    def __post_init__(self) -> None:
        if self.optimizer.lower() != "adam":
            raise ValueError(f"The only optimizer is 'adam', not {self.optimizer!r}")
        if min(self.batch_size, self.epochs, self.shard_samples) < 1:
            raise ValueError("batch_size, epochs and shard_samples must be at least 1")


@dataclass(frozen=True, kw_only=True)
class Feedforward(NetworkSetting):
    """Dense ReLU6 layers of equal width over the flattened window, and one linear output."""

    family = "feedforward"
    units: int = 64
    layers: int = 2


@dataclass(frozen=True, kw_only=True)
class Recurrent(NetworkSetting):
    """Three LSTM layers, with dropout after the first two, then linear layers of 25 and 1 units."""

    family = "recurrent"
    units: int = 150
    batch_size: int = 16
    dropout_rate: float = 0.3
    # The L2 penalty on the input weights of the LSTM layers.
    weight_penalty: float = 0.01


FAMILIES = {
    cls.family: cls
    for cls in (Forest, Boosting, SubsampledBoosting, Feedforward, Recurrent)
}


def setting_from_dict(config: dict) -> Setting:
    """Deserialize a setting from the output of :meth:`Setting.to_dict`."""
    parameters = dict(config)
    return FAMILIES[parameters.pop("family")](**parameters)
