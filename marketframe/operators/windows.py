"""Sliding-window samples that pair a row's label with a lookback window of preceding rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    assert_true,
    col,
    collect_list,
    concat_ws,
    date_add,
    explode,
    flatten,
    lag,
    lead,
    lit,
    sequence,
    size,
    when,
)

from marketframe.operators import splits
from marketframe.operators.series import DAILY, SinglePartitionSeries

# Columns for a row's feature array and the flag that separates samples from history-only rows.
VALUES, IS_SAMPLE = "_values", "_is_sample"

# Partition by the sample flag so that history-only rows don't count towards fold sizes.
SAMPLE_SERIES = SinglePartitionSeries(("symbol", IS_SAMPLE))


class WindowShape(NamedTuple):
    """The shape of a lookback window: ``steps`` rows of ``features``, oldest first."""

    steps: int
    features: tuple[str, ...]
    # Number of rows to predict after the window. If above 1, labels and predictions are arrays.
    horizons: int = 1

    def lag_names(self) -> list[str]:
        """Return a flattened window's ``<feature>_<step>`` column names. Step 0 is the oldest."""
        return [
            f"{feature}_{step}"
            for step in range(self.steps)
            for feature in self.features
        ]


@dataclass(frozen=True)
class Samples:
    """Sliding-window samples stored as their underlying daily rows.

    Windows overlap, so materializing them multiplies the data size by the window length. Instead,
    a sample is a flagged row whose window is the preceding ``steps`` rows. Only rows are shuffled,
    and windows are built lazily by the consumer.
    """

    rows: DataFrame
    shape: WindowShape

    @classmethod
    def cut(
        cls, df: DataFrame, features: Sequence[str], label: str, steps: int = 21
    ) -> "Samples":
        """Create a sample per row with ``steps`` prior rows in its symbol and chronological split."""
        is_same_split = (
            lag("split_name", steps).over(DAILY.window()).eqNullSafe(col("split_name"))
        )
        flagged_df = df.select(
            "symbol",
            "bar_date",
            "split_name",
            array(*features).alias(VALUES),
            col(label).alias("label"),
            is_same_split.alias(IS_SAMPLE),
        )
        return cls(flagged_df, WindowShape(steps, tuple(features)))

    @classmethod
    def upcoming(cls, df: DataFrame, shape: WindowShape) -> "Samples":
        """Create one unlabelled sample per symbol from its latest rows, to predict the next row.

        Each sample has ``window_start``, ``window_end`` and the latest row's other columns.
        """
        window = DAILY.window()
        bar_date = col("bar_date")
        df = df.withColumn(VALUES, array(*shape.features)).drop(*shape.features)
        latest_df = df.withColumn("_age", splits.length() - 1 - splits.position())
        latest_df = latest_df.filter(col("_age") < shape.steps).withColumns(
            {
                "window_start": lag(bar_date, shape.steps - 1).over(window),
                "window_end": bar_date,
            }
        )
        # Duplicate a full window's latest row, dated a day later, as a placeholder for the next.
        day_offsets = sequence(lit(0), col("window_start").isNotNull().cast("int"))
        extended_df = latest_df.withColumn("_ahead", explode(day_offsets)).withColumns(
            {"bar_date": date_add(bar_date, "_ahead"), IS_SAMPLE: col("_ahead") == 1}
        )
        return cls(extended_df.drop("_age", "_ahead"), shape)

    @classmethod
    def after_each(
        cls, df: DataFrame, shape: WindowShape, target_column: str
    ) -> "Samples":
        """Create one unlabelled sample per full window, including the latest.

        Adds ``window_end`` and replaces ``target_column`` with an array of its available values
        over the forecast horizon. Other columns must be constant within a symbol.
        """
        window = DAILY.window()
        bar_date = col("bar_date")
        df = df.withColumn(VALUES, array(*shape.features)).drop(*shape.features)
        # Duplicate the latest row, dated a day later, as a placeholder for the next.
        df = df.withColumn(
            "_is_newest", lead(bar_date).over(window).isNull().cast("int")
        )
        extended_df = df.withColumn("_ahead", explode(sequence(lit(0), "_is_newest")))
        actuals = collect_list(when(col("_ahead") == 0, col(target_column)))
        sample_columns = {
            "window_end": lag(bar_date).over(window),
            IS_SAMPLE: lag(bar_date, shape.steps).over(window).isNotNull(),
            target_column: actuals.over(window.rowsBetween(0, shape.horizons - 1)),
        }
        extended_df = extended_df.withColumn(
            "bar_date", date_add(bar_date, "_ahead")
        ).withColumns(sample_columns)
        return cls(extended_df.drop("_is_newest", "_ahead"), shape)

    def looking_ahead(self, horizons: int) -> "Samples":
        """Build multi-horizon labels from the current and next rows, null past the split's end."""
        if horizons < 1:
            raise ValueError("horizons must be at least 1")
        window = DAILY.window()
        split = col("split_name")
        future_labels = [
            when(
                lead(split, offset).over(window) == split,
                lead("label", offset).over(window),
            )
            for offset in range(1, horizons)
        ]
        labelled_df = (
            self.rows.withColumn("label", array("label", *future_labels))
            if future_labels
            else self.rows
        )
        return Samples(labelled_df, self.shape._replace(horizons=horizons))

    def training(self) -> "Samples":
        """Return the samples in the 'train' split."""
        return replace(self, rows=self.rows.filter(splits.in_split(splits.TRAIN)))

    def with_fold(self, fold: Column) -> "Samples":
        """Assign each sample an integer ``fold``. Fitting ignores samples with a null fold."""
        return replace(
            self, rows=self.rows.withColumn("fold", when(col(IS_SAMPLE), fold))
        )

    def expanding_folds(self, folds: int) -> "Samples":
        """Return the training samples assigned to expanding-window folds."""
        return self.training().with_fold(splits.expanding_fold(folds, SAMPLE_SERIES))

    def shuffled_folds(self, folds: int, seed: int = splits.SHUFFLE_SEED) -> "Samples":
        """Return the training samples assigned to shuffled folds."""
        return self.training().with_fold(
            splits.shuffled_fold(folds, seed, SAMPLE_SERIES)
        )

    def ordered(self) -> DataFrame:
        """Return all rows, partitioned by symbol and sorted by date within each symbol."""
        return DAILY.ordered(self.rows)

    def with_windows(self) -> DataFrame:
        """Return all rows with a nested ``lookback`` array. A malformed one fails the job on read."""
        is_valid = ~col(IS_SAMPLE) | (size("lookback") == self.shape.steps)
        return self._cut().filter(
            assert_true(is_valid, _error_message("A malformed window")).isNull()
        )

    def sound(self) -> "Samples":
        """Keep only the samples that have a complete window and a label."""
        is_complete = (size("lookback") == self.shape.steps) & col("label").isNotNull()
        flagged_df = self._cut().withColumn(IS_SAMPLE, col(IS_SAMPLE) & is_complete)
        return replace(self, rows=flagged_df.drop("lookback"))

    def unchecked(self) -> DataFrame:
        """Return the samples as :meth:`nested` does, but without validating them."""
        return self._samples_among(self._cut())

    def frame(self) -> DataFrame:
        """Return one row per sample, without its window."""
        return self._samples_among(self.rows)

    def nested(self) -> DataFrame:
        """Return one row per labelled sample, with its ``lookback`` window materialized."""
        has_label = assert_true(
            col("label").isNotNull(), _error_message("No label")
        ).isNull()
        samples_df = self._samples_among(self.with_windows()).filter(has_label)
        return samples_df.select(*samples_df.drop("label").columns, "label")

    def _cut(self) -> DataFrame:
        # Rows with a null or NaN are skipped, so a full-length window has no missing values.
        lookback = collect_list(when(~array_contains(VALUES, math.nan), col(VALUES)))
        window = DAILY.window().rowsBetween(-self.shape.steps, -1)
        return self.rows.withColumn("lookback", lookback.over(window))

    def _samples_among(self, df: DataFrame) -> DataFrame:
        return df.filter(col(IS_SAMPLE)).drop(IS_SAMPLE, VALUES)


def build_lookback_windows(
    df: DataFrame, features: Sequence[str], label: str, steps: int = 21
) -> DataFrame:
    """Build samples with a ``lookback`` window and ``label`` from rows already assigned a split."""
    return Samples.cut(df, features, label, steps).nested()


def flatten_windows(samples: DataFrame) -> DataFrame:
    """Replace ``lookback`` with ``lag_values``, the window flattened in row-major order."""
    flattened_df = samples.withColumn("lookback", flatten("lookback"))
    return flattened_df.withColumnRenamed("lookback", "lag_values")


def unflatten_windows(samples: DataFrame, shape: WindowShape) -> DataFrame:
    """Reshape ``lag_values`` into ``lookback``, reversing :func:`flatten_windows`."""
    num_features = len(shape.features)
    lookback = array(
        *[
            F.slice("lag_values", 1 + step * num_features, num_features)
            for step in range(shape.steps)
        ]
    )
    return samples.withColumn("lag_values", lookback).withColumnRenamed(
        "lag_values", "lookback"
    )


def expand_lag_columns(
    samples: DataFrame, shape: WindowShape, numbered: bool = False
) -> DataFrame:
    """Expand ``lag_values`` into columns ``<feature>_<step>`` (step 0 oldest) or ``C1`` onward."""
    names = shape.lag_names()
    if numbered:
        names = [f"C{number}" for number in range(1, len(names) + 1)]
    lag_exprs = [f"lag_values[{index}] AS `{name}`" for index, name in enumerate(names)]
    return samples.selectExpr("* EXCEPT (lag_values)", *lag_exprs)


def collapse_lag_columns(samples: DataFrame, shape: WindowShape) -> DataFrame:
    """Pack default-named lag columns into ``lag_values``, reversing :func:`expand_lag_columns`."""
    columns_sql = ", ".join(f"`{name}`" for name in shape.lag_names())
    return samples.selectExpr(
        f"* EXCEPT ({columns_sql})", f"array({columns_sql}) AS lag_values"
    )


def _error_message(reason: str) -> Column:
    return concat_ws(
        " ", lit(f"{reason} for"), "symbol", col("bar_date").cast("string")
    )
