"""Read the logs of previous runs, removing duplicates and replacing non-finite values with null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketframe.presets import Preset
from marketframe.sources.landed import nullify_non_finite, read_table


def scan_runs(
    spark: SparkSession, data_dir: str, preset: Preset | None = None
) -> DataFrame:
    """Read the finished runs, optionally filtered by preset."""
    runs = nullify_non_finite(read_table(spark, data_dir, "model_runs"))
    return runs.filter(col("preset") == preset.name) if preset else runs


def scan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scaled label and prediction for each run and date, dropping duplicate rows."""
    return nullify_non_finite(read_table(spark, data_dir, "run_predictions")).distinct()


def scan_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training and validation loss for each run and epoch, dropping duplicate rows."""
    return nullify_non_finite(read_table(spark, data_dir, "epoch_losses")).distinct()
