"""Jobs that prepare model inputs: scalers, scaled features, samples and folds."""

import math

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import profiles, scaling, splits
from marketframe.operators.samples import TrainingSet, training_samples
from marketframe.operators.windows import (
    flatten_windows,
    collapse_lag_columns,
    expand_lag_columns,
)
from marketframe.presets import AUTOML, LEAK_FREE, SEQUENCE
from marketframe.runs.inputs import MarketData
from marketframe.sources.market import (
    BAR_KEY,
    scan_bar_dates,
    scan_prices,
    scan_releases,
)
from marketframe.workspace import (
    new_folder,
    temporary_stages,
    write_avro_table,
    write_table,
)


def scaler_statistics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit each symbol's scaler on its training rows, write the statistics and return them."""
    with temporary_stages(spark):
        dataset = MarketData(data_dir).training_set(spark, SEQUENCE)
        return _write_scalers(dataset, store_dir or new_folder(spark, "samples"))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize both splits with training statistics and add the inverse-transformed open."""
    dataset = MarketData(data_dir).training_set(spark, SEQUENCE)
    restored_columns = {"restored_open": SEQUENCE.label}
    df = scaling.unstandardize(
        dataset.scaled(), dataset.scalers, SEQUENCE.label, restored_columns
    )
    return df.select(*BAR_KEY, "split_name", *SEQUENCE.features, *restored_columns)


def sequence_training_samples(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the sequence model's windows and scalers, and return the samples."""
    output_dir = store_dir or new_folder(spark, "samples")
    with temporary_stages(spark):
        dataset = MarketData(data_dir).training_set(spark, SEQUENCE)
        _write_scalers(dataset, output_dir)
        # zstd compresses overlapping windows better; Snappy resets its history every few windows.
        return write_table(dataset.samples().nested(), f"{output_dir}/samples", "zstd")


def automl_training_samples(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the scalers and wide-format tabular samples; return the samples with flat lag arrays.

    Samples are stored as Avro, which compresses the overlap between consecutive windows well.
    """
    output_dir = store_dir or new_folder(spark, "samples")
    with temporary_stages(spark):
        dataset = MarketData(data_dir).training_set(spark, AUTOML)
        _write_scalers(dataset, output_dir)
        samples = dataset.samples()
        wide_df = expand_lag_columns(flatten_windows(samples.nested()), samples.shape)
        # Validated windows have no nulls. Non-nullable columns avoid an Avro union tag per value.
        wide_df = wide_df.fillna(math.nan, samples.shape.lag_names())
        written_df = write_avro_table(wide_df, f"{output_dir}/samples")
    flat_df = collapse_lag_columns(written_df, samples.shape)
    return flat_df.select(*BAR_KEY, "split_name", "lag_values", "label")


def leak_free_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequence samples from point-in-time macro data, fitting IQR bounds on training rows."""
    return training_samples(MarketData(data_dir).features(spark, LEAK_FREE), LEAK_FREE)


def sample_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each preprocessing stage, per symbol and preset."""
    return profiles.sample_attrition(
        scan_prices(spark, data_dir), scan_releases(spark, data_dir)
    )


def time_series_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 10
) -> DataFrame:
    """Assign bar roles in expanding-window folds, where training always precedes validation."""
    folds_df = splits.time_series_folds(scan_bar_dates(spark, data_dir), n_folds)
    return folds_df.select("symbol", "fold", "bar_date", "fold_role")


def shuffled_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 2, seed: int = 42
) -> DataFrame:
    """Assign each symbol's bars to balanced folds using a reproducible random order."""
    bars = scan_bar_dates(spark, data_dir).withColumn("symbol_rows", splits.length())
    return splits.shuffled_folds(bars, n_folds, seed)


def _write_scalers(dataset: TrainingSet, output_dir: str) -> DataFrame:
    return write_table(
        scaling.scaler_statistics(dataset.scalers), f"{output_dir}/scalers"
    )
