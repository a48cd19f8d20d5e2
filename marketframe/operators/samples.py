"""Build training samples from a feature table: remove outliers, split, scale and window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, xxhash64

from marketframe.operators.outliers import iqr_filter
from marketframe.operators.scaling import fit_scaler, standardize, unstandardize
from marketframe.operators.splits import TRAIN, chronological_split, in_split
from marketframe.operators.windows import Samples
from marketframe.presets import Preset
from marketframe.sources.market import BAR_KEY
from marketframe.workspace import stage, stage_bucketed


def select_features(features: DataFrame, preset: Preset) -> DataFrame:
    """Select the key columns, the preset's features in order, and its label."""
    return features.select(*BAR_KEY, *preset.columns)


def split_rows(
    features: DataFrame, preset: Preset, bucketed: bool = False
) -> DataFrame:
    """Apply the preset's outlier filter and assign each row a ``split_name``."""
    df = select_features(features, preset)
    if preset.fence_training_only:
        df = chronological_split(df, preset.train_share)
        return iqr_filter(
            df, preset.fenced, preset.fence_width, in_split(TRAIN), bucketed
        )
    filtered_df = iqr_filter(df, preset.fenced, preset.fence_width, bucketed=bucketed)
    return chronological_split(filtered_df, preset.train_share)


@dataclass(frozen=True)
class TrainingSet:
    """Filtered and split feature rows, with scalers fitted on the training split.

    The feature rows are stored once, bucketed by symbol, along with each symbol's IQR bounds and
    scaler. Filtering, splitting and scaling are applied on read, without another shuffle.
    """

    preset: Preset
    rows: DataFrame
    scalers: DataFrame

    @classmethod
    def prepare(
        cls, features: DataFrame, preset: Preset, bucketed: bool = False
    ) -> "TrainingSet":
        """Build the preset's training set. Input already ``bucketed`` by symbol is not copied."""
        if not bucketed:
            features = stage_bucketed(
                select_features(features, preset).repartition("symbol"), "symbol"
            )
        split_df = split_rows(features, preset, bucketed=True)
        return cls(
            preset,
            split_df,
            stage(fit_scaler(split_df.filter(in_split(TRAIN)), preset.columns)),
        )

    def scaled(self) -> DataFrame:
        """Return the rows of both splits, scaled with their symbol's training statistics."""
        # Unlike a sort-merge join, a hash join preserves date order for the downstream windows.
        return standardize(
            self.rows, self.scalers.hint("shuffle_hash"), self.preset.columns
        )

    def samples(self) -> Samples:
        """Return the scaled samples of both splits."""
        preset = self.preset
        return Samples.cut(self.scaled(), preset.features, preset.label, preset.steps)

    def digest(self) -> str:
        """Return a row count and checksum string for comparing the rows of two training sets."""
        row_count, checksum = self.rows.agg(count("*"), bit_xor(xxhash64("*"))).first()
        return f"{row_count}_{checksum}"

    def in_prices(self, predictions: DataFrame) -> DataFrame:
        """Add ``actual_price`` and ``predicted_price`` by unscaling labels and predictions."""
        price_columns = {"actual_price": "label", "predicted_price": "prediction"}
        return unstandardize(
            predictions, self.scalers, self.preset.label, price_columns
        )


def training_samples(features: DataFrame, preset: Preset) -> DataFrame:
    """Build samples with ``lookback`` windows from a feature table using the given preset."""
    return TrainingSet.prepare(features, preset).samples().nested()
