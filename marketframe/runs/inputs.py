"""Input data shared by all runs and model jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators.features import build_feature_table
from marketframe.operators.samples import TrainingSet
from marketframe.presets import Preset
from marketframe.sources.market import BAR_KEY, scan_prices, scan_releases
from marketframe.workspace import stage_bucketed


@dataclass(frozen=True)
class MarketData:
    """A directory of landed tables with symbol and date filters. ``None`` disables a filter.

    Bars are filtered to ``[start, end)``; for macro periods, ``end`` is inclusive.
    Periods before ``start`` are retained because one of them still applies to the first bars.
    ``fetched_before`` excludes later downloads so that a historical run can be replayed.
    """

    folder: str
    symbols: Sequence[str] | None = None
    start: date | None = None
    end: date | None = None
    fetched_before: datetime | None = None

    def features(self, spark: SparkSession, preset: Preset) -> DataFrame:
        """Build the feature table for the preset."""
        filters = (self.symbols, self.start, self.end, self.fetched_before)
        bars = scan_prices(spark, self.folder, *filters)
        releases = scan_releases(spark, self.folder, end=self.end)
        return build_feature_table(bars, releases, preset)

    def bucketed_features(
        self, spark: SparkSession, preset: Preset, *extra_cols: str
    ) -> DataFrame:
        """Stage the feature table's key, preset and extra columns, bucketed by symbol."""
        columns = dict.fromkeys([*BAR_KEY, *extra_cols, *preset.columns])
        return stage_bucketed(self.features(spark, preset).select(*columns), "symbol")

    def training_set(self, spark: SparkSession, preset: Preset) -> TrainingSet:
        """Return the preprocessed rows and scalers for the preset."""
        return TrainingSet.prepare(
            self.bucketed_features(spark, preset), preset, bucketed=True
        )
