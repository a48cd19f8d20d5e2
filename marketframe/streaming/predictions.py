"""Micro-batch handler for logged predictions. Only the runs in a batch are recomputed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketframe.operators.evaluation import error_metrics
from marketframe.sources.landed import SCHEMAS, nullify_non_finite
from marketframe.sources.store import Store, Table

PREDICTIONS = Table(
    "run_predictions", SCHEMAS["run_predictions"], ("execution_id", "bar_date")
)
RUN_METRICS = Table(
    "run_metrics",
    "execution_id bigint, split_name string, symbol string, n_rows bigint, rmse double, "
    "mae double, r2 double, price_rmse double",
    ("execution_id", "split_name"),
)


def update_run_metrics(store: Store, predictions: DataFrame, runs: DataFrame) -> None:
    """Update error metrics per run and split. Predictions are upserted so duplicates count once."""
    store.upsert(PREDICTIONS, nullify_non_finite(predictions))
    run_ids = predictions.select("execution_id")
    run_predictions = store.matching(PREDICTIONS, run_ids)
    metrics = error_metrics(run_predictions, RUN_METRICS.key, ("rmse", "mae", "r2"))
    target_scales = runs.select("execution_id", "symbol", "target_scale")
    metrics_with_scale = metrics.join(target_scales, "execution_id", "left")
    run_metrics = metrics_with_scale.withColumn(
        "price_rmse", col("rmse") * F.abs("target_scale")
    )
    store.replace(RUN_METRICS, run_ids, run_metrics)
