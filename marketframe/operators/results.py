"""Build result tables from a run's scored samples.

These operators take *run prices*: one row per ``execution_id``, ``symbol`` and ``bar_date`` with
``run_date``, ``split_name``, the scaled ``label`` and ``prediction``, and ``actual_price`` and
``predicted_price``. Result tables assign rows consecutive calendar dates relative to the run date,
so each row also keeps its original date as ``source_date``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, date_add, date_sub

from marketframe.functions.numeric import unscale
from marketframe.operators.series import SinglePartitionSeries
from marketframe.operators.splits import (
    TEST,
    TRAIN,
    in_split,
    length,
    position,
    tail_rows,
)

RUN_KEY = ("execution_id", "symbol")
RUN_SERIES = SinglePartitionSeries(RUN_KEY)

# Forecast horizon of a model-selection run, in days.
FORECAST_STEPS = 21


def run_prices(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Convert labels and predictions back to prices using each logged run's mean and scale."""
    scaler_columns = ("target_mean", "target_scale")
    joined_df = predictions.join(
        runs.select(*RUN_KEY, "preset", "run_date", *scaler_columns), "execution_id"
    )
    price_columns = {
        "actual_price": unscale("label", *scaler_columns),
        "predicted_price": unscale("prediction", *scaler_columns),
    }
    return joined_df.withColumns(price_columns).drop(*scaler_columns)


def forecast_dates(offset: int) -> Column:
    """Assign consecutive dates in bar order, starting ``offset`` days after the run date."""
    return date_add("run_date", position(RUN_SERIES) + offset)


def backdated_dates() -> Column:
    """Assign consecutive dates in bar order, ending on the run date."""
    return date_sub(
        "run_date", (length(RUN_SERIES) - 1 - position(RUN_SERIES)).cast("int")
    )


def backdate_rows(prices: DataFrame) -> DataFrame:
    """Return the training rows' actual and predicted prices with a backdated ``stored_date``."""
    return prices.filter(in_split(TRAIN)).select(
        *RUN_KEY,
        backdated_dates().alias("stored_date"),
        col("bar_date").alias("source_date"),
        "actual_price",
        "predicted_price",
    )


def dated_forecasts(prices: DataFrame, offset: int = 0) -> DataFrame:
    """Return test predictions with ``forecast_date`` starting ``offset`` days after the run date.

    Null predictions are dropped after dates are assigned, leaving gaps in the sequence.
    """
    forecasts_df = prices.filter(in_split(TEST)).select(
        *RUN_KEY,
        "run_date",
        forecast_dates(offset).alias("forecast_date"),
        col("bar_date").alias("source_date"),
        "predicted_price",
    )
    return forecasts_df.dropna(subset="predicted_price")


def tail_forecast(prices: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """Return the last ``steps`` test predictions as forecasts for the days after the run."""
    return dated_forecasts(
        tail_rows(prices.filter(in_split(TEST)), steps, RUN_SERIES), offset=1
    )


def find_unpaired_runs(prices: DataFrame) -> DataFrame:
    """Return runs with training rows missing either price, counted in ``unpaired_rows``."""
    has_null_price = col("actual_price").isNull() | col("predicted_price").isNull()
    unpaired_df = prices.filter(in_split(TRAIN) & has_null_price)
    return unpaired_df.groupBy("execution_id").agg(count("*").alias("unpaired_rows"))
