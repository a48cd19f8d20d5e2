"""Feature, label and preprocessing presets for building training samples from bars."""

from dataclasses import dataclass, replace

MACRO_CHANGES = ("gdp_change", "unemployment_change")

# Model input features, in the order they appear in a look-back window.
MODEL_FEATURES = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close_price",
    "volume",
    "sma",
    "ema",
    "rsi",
    "macd_hist",
    "upper_band",
    "lower_band",
    "cumulative_return",
    "vwap",
    *MACRO_CHANGES,
)


@dataclass(frozen=True)
class Preset:
    """Sample preprocessing configuration. Derive variants with :func:`dataclasses.replace`."""

    name: str
    features: tuple[str, ...] = MODEL_FEATURES
    # The label is this column, `target_lead` bars after the row that follows the window.
    target_column: str = "open_price"
    target_lead: int = 0
    # Number of rows in a look-back window.
    steps: int = 21
    train_share: float = 0.8
    # A row is an outlier if a column lies this many interquartile ranges outside its quartiles.
    fence_width: float = 1.5
    # Columns excluded from outlier detection.
    unfenced: tuple[str, ...] = ()
    # Split first, then fit and apply the outlier bounds on the training rows only.
    fence_training_only: bool = False
    # Use only macro values that had been published before each bar.
    point_in_time: bool = False

    def __post_init__(self) -> None:
        if self.steps < 1 or self.target_lead < 0 or not 0 < self.train_share <= 1:
            raise ValueError(
                "Need steps >= 1, target_lead >= 0 and 0 < train_share <= 1"
            )

    @property
    def label(self) -> str:
        """The name of the label column in the feature table."""
        return "target" if self.target_lead else self.target_column

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns to scale: the features and the label."""
        return tuple(dict.fromkeys([*self.features, self.label]))

    @property
    def fenced(self) -> tuple[str, ...]:
        """The columns checked for outliers."""
        return tuple(name for name in self.columns if name not in self.unfenced)


SEQUENCE = Preset("seq")
AUTOML = Preset("auto", features=MODEL_FEATURES[1:], target_lead=1)

# Macro changes are 0 on most days, so IQR filtering would drop every day with a non-zero change.
LEAK_FREE = replace(
    SEQUENCE,
    name="leak_free",
    unfenced=MACRO_CHANGES,
    fence_training_only=True,
    point_in_time=True,
)
