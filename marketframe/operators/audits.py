"""Audit reports on the completeness, freshness and accuracy of predictions from earlier runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    every,
    greatest,
    last,
    lead,
    lit,
    max_by,
    signum,
    struct,
    try_divide,
    when,
)

from marketframe.functions import metrics
from marketframe.functions.numeric import finite_or_null
from marketframe.operators.results import RUN_KEY, run_prices
from marketframe.operators.series import DAILY
from marketframe.operators.splits import TEST, TRAIN, in_split
from marketframe.presets import AUTOML
from marketframe.sources.market import BAR_KEY

# Prices within half a cent of each other are treated as equal.
PRICE_TOLERANCE = 0.005


def validate_runs(runs: DataFrame, logged_predictions: DataFrame) -> DataFrame:
    """Count duplicate, incomplete and misplaced prediction rows for each run in either table."""
    samples = logged_predictions.groupBy(
        "execution_id",
        "bar_date",
        "split_name",
        finite_or_null("label").isNull().alias("no_label"),
        finite_or_null("prediction").isNull().alias("no_prediction"),
    ).agg(count("*").alias("copies"))
    bar_date = col("bar_date")
    train_end = F.max(when(in_split(TRAIN), bar_date)).over(
        Window.partitionBy("execution_id")
    )
    counts = (
        samples.withColumn("misplaced", in_split(TEST) & (bar_date < train_end))
        .groupBy("execution_id")
        .agg(
            count("*").alias("n_samples"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            count_if("no_label").alias("missing_labels"),
            count_if("no_prediction").alias("missing_predictions"),
            count_if("misplaced").alias("misplaced_test_rows"),
        )
    )
    finished_runs = runs.select("execution_id", lit(True).alias("finished"))
    report = finished_runs.join(counts, "execution_id", "full").fillna(0).fillna(False)
    max_violations = greatest(
        "missing_labels", "missing_predictions", "misplaced_test_rows"
    )
    is_valid = col("finished") & (col("n_samples") > 0) & (max_violations == 0)
    return report.withColumn("is_valid", is_valid)


def align_with_bars(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Join run prices to the target bar's open price and flag labels that no longer match it."""
    current_bar = struct("bar_date", "open_price")
    next_bar = lead(current_bar, AUTOML.target_lead).over(DAILY.window())
    opens = bars.select(*BAR_KEY, "open_price", next_bar.alias("next_bar"))
    target = when(col("preset") == AUTOML.name, col("next_bar")).otherwise(current_bar)
    return prices.join(opens, list(BAR_KEY)).select(
        "execution_id",
        "bar_date",
        "symbol",
        "split_name",
        target["bar_date"].alias("target_date"),
        target["open_price"].alias("market_open"),
        col("actual_price").alias("label_price"),
        "predicted_price",
        (F.abs(col("actual_price") - target["open_price"]) > PRICE_TOLERANCE).alias(
            "restated"
        ),
    )


def errors_by_horizon(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute forecast errors against actual open prices, by symbol and horizon in days."""
    opens = bars.select("symbol", col("bar_date").alias("forecast_date"), "open_price")
    actual = col("open_price")
    forecast = col("predicted_price")
    return (
        forecasts.join(opens, ["symbol", "forecast_date"], "left")
        .groupBy("symbol", datediff("forecast_date", "run_date").alias("horizon_days"))
        .agg(
            count("*").alias("n_forecasts"),
            count(actual).alias("n_settled"),
            metrics.rmse(actual, forecast).alias("rmse"),
            metrics.mae(actual, forecast).alias("mae"),
        )
    )


def get_previous_closes(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the last non-null close strictly before each distinct symbol and date in ``df``.

    A date does not need a matching bar. Lookup keys are deduplicated first, so the window sorts at
    most two rows per symbol and day.
    """
    lookup_keys = df.select(*BAR_KEY).filter(col("bar_date").isNotNull()).distinct()
    closes = bars.select(*BAR_KEY, "close_price").dropna(subset="close_price")
    has_close = col("close_price").isNotNull()
    window = Window.partitionBy("symbol").orderBy("bar_date", has_close)
    ffill_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lookup_keys.unionByName(closes, allowMissingColumns=True)
        .withColumn(
            "previous_close", last("close_price", ignorenulls=True).over(ffill_window)
        )
        .filter(~has_close)
        .drop("close_price")
    )


def forecast_skill(
    runs: DataFrame, predictions: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compare each run's test RMSE with a naive previous-close baseline and compute its hit rate.

    Only test rows with a label, a prediction and a previous close are included. ``skill`` is
    positive if the run beats the baseline. ``hit_rate`` is the directional accuracy on rows where
    the price moved from the previous close; predicting no change counts as a miss.
    """
    actual, predicted, baseline = map(
        col, ("actual_price", "predicted_price", "previous_close")
    )
    test_df = run_prices(runs, predictions.filter(in_split(TEST)))
    test_df = test_df.dropna(subset=["actual_price", "predicted_price"])
    df = test_df.join(get_previous_closes(test_df, bars), list(BAR_KEY)).filter(
        baseline.isNotNull()
    )
    has_moved = F.abs(actual - baseline) > PRICE_TOLERANCE
    is_hit = has_moved & (signum(predicted - baseline) == signum(actual - baseline))
    scores = df.groupBy("execution_id").agg(
        count("*").alias("n_test"),
        finite_or_null(metrics.rmse(actual, predicted)).alias("model_rmse"),
        finite_or_null(metrics.rmse(actual, baseline)).alias("baseline_rmse"),
        count_if(has_moved).alias("n_moves"),
        count_if(is_hit).alias("n_called"),
    )
    report = runs.join(scores, "execution_id", "left").fillna(
        {"n_test": 0, "n_moves": 0}
    )
    return report.select(
        *RUN_KEY,
        "preset",
        "n_test",
        "model_rmse",
        "baseline_rmse",
        finite_or_null(1 - try_divide("model_rmse", "baseline_rmse")).alias("skill"),
        "n_moves",
        try_divide("n_called", "n_moves").alias("hit_rate"),
    )


def select_best_runs(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each symbol's run with the lowest test RMSE in price units; ties go to the latest run.

    Runs with a null label or prediction in any test row are excluded.
    """
    label = col("label")
    prediction = col("prediction")
    # Summing in date order makes runs with equal predictions tie exactly.
    test_df = predictions.filter(in_split(TEST)).repartition("execution_id")
    errors = (
        test_df.sortWithinPartitions("execution_id", "bar_date")
        .groupBy("execution_id")
        .agg(
            count("*").alias("n_test"),
            every(label.isNotNull() & prediction.isNotNull()).alias("is_complete"),
            metrics.rmse(label, prediction).alias("scaled_rmse"),
        )
    )
    candidates = (
        runs.join(errors.filter("is_complete"), "execution_id")
        .withColumn(
            "test_rmse", finite_or_null(col("scaled_rmse") * F.abs("target_scale"))
        )
        .dropna(subset=["target_mean", "test_rmse"])
    )
    run = struct("execution_id", "preset", "test_rmse", "n_test")
    best = max_by(run, struct(-col("test_rmse"), "execution_id"))
    best_runs = candidates.groupBy("symbol").agg(
        best.alias("best"), count("*").alias("n_runs")
    )
    return best_runs.select("symbol", "best.*", "n_runs")
