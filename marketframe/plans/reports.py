"""Jobs that validate and evaluate the predictions of logged runs."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import audits
from marketframe.operators.evaluation import error_metrics, naive_predictions
from marketframe.operators.results import run_prices, tail_forecast
from marketframe.presets import AUTOML
from marketframe.sources.landed import read_table
from marketframe.sources.market import scan_prices
from marketframe.sources.run_logs import scan_predictions, scan_runs


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for completion, one prediction per label and a chronological split."""
    raw_predictions = read_table(spark, data_dir, "run_predictions")
    return audits.validate_runs(scan_runs(spark, data_dir), raw_predictions)


def align_predictions_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the open price on its target date and flag restated labels."""
    prices = run_prices(scan_runs(spark, data_dir), scan_predictions(spark, data_dir))
    return audits.align_with_bars(prices, scan_prices(spark, data_dir))


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for a naive baseline that uses the previous open as its forecast."""
    return error_metrics(
        naive_predictions(scan_prices(spark, data_dir)), ["symbol", "split_name"]
    )


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast errors of AutoML runs by symbol and horizon in days."""
    prices = run_prices(
        scan_runs(spark, data_dir, AUTOML), scan_predictions(spark, data_dir)
    )
    return audits.errors_by_horizon(tail_forecast(prices), scan_prices(spark, data_dir))


def run_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test-set directional accuracy and skill versus a last-close baseline."""
    runs = scan_runs(spark, data_dir)
    predictions = scan_predictions(spark, data_dir)
    return audits.forecast_skill(runs, predictions, scan_prices(spark, data_dir))


def best_run_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's run with the lowest test RMSE in price units, across both presets."""
    return audits.select_best_runs(
        scan_runs(spark, data_dir), scan_predictions(spark, data_dir)
    )
