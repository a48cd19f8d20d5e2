"""Score models on sorted rows, using zero-copy views for the overlapping windows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from marketframe.operators.windows import IS_SAMPLE, VALUES, Samples
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

# Windows per forward pass, which bounds the memory for activations.
SCORING_BATCH = 256


class Predictor(Protocol):
    """A network or tree ensemble whose parameters are supplied separately."""

    def prediction_shape(self, n_samples: int) -> tuple[int, ...]: ...

    def prediction_function(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]: ...


def as_matrix(rows: pa.RecordBatch | pa.Table, *extra_cols: str) -> np.ndarray:
    """Stack the features and extra columns of a non-empty batch into a matrix; nulls become NaN."""
    columns = (rows[name] for name in (VALUES, *extra_cols))
    flattened = (
        pc.list_flatten(col) if pa.types.is_nested(col.type) else col for col in columns
    )
    return np.hstack(
        [np.asarray(values).reshape(len(rows), -1) for values in flattened]
    )


def with_history(
    batches: Iterable[pa.RecordBatch | pa.Table], steps: int, *extra_cols: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch and its matrix, prefixed with the preceding ``steps`` rows."""
    history = None
    for batch in filter(len, batches):
        batch_values = as_matrix(batch, *extra_cols)
        if history is None:
            history = np.full((steps, batch_values.shape[1]), np.nan)
        history = np.concatenate([history[-steps:], batch_values])
        yield batch, history


def window_views(values: np.ndarray, steps: int) -> np.ndarray:
    """Return a view of the preceding ``steps`` rows for each row after the first ``steps``."""
    return sliding_window_view(values, (steps, values.shape[1]))[:-1, 0]


def forward(
    predictor: Predictor, parameters: np.ndarray, windows: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return predictions for the windows indexed by ``rows``."""
    predictions = np.empty(predictor.prediction_shape(len(rows)))
    predict = predictor.prediction_function()
    for start in range(0, len(rows), SCORING_BATCH):
        batch_slice = slice(start, start + SCORING_BATCH)
        if np.isnan(batch_windows := windows[rows[batch_slice]]).any():
            raise ValueError("A malformed window: it lacks rows or values")
        predictions[batch_slice] = predict(parameters, batch_windows)
    return predictions


def score_windows(
    samples: Samples, specs: Sequence[tuple[str, Predictor, np.ndarray, int | None]]
) -> DataFrame:
    """Return one row per sample, with the prediction columns described by ``specs``.

    Each spec is (output column, predictor, parameters, fold or None). Scoring uses double
    precision, so a prediction does not depend on its position in a batch. Multi-horizon
    predictions are arrays. The features make up most of a row and are not returned by the tasks.
    """
    steps = samples.shape.steps
    predictors = {name: predictor for name, predictor, *_ in specs}
    base_schema = samples.frame().schema

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in with_history(batches, steps):
            windows = window_views(values, steps)
            outputs = {
                name: np.ma.masked_all(predictor.prediction_shape(len(batch)))
                for name, predictor in predictors.items()
            }
            for name, predictor, parameters, fold in specs:
                filter_col, filter_value = (
                    (IS_SAMPLE, True) if fold is None else ("fold", fold)
                )
                rows = np.flatnonzero(np.asarray(batch[filter_col]) == filter_value)
                outputs[name][rows] = forward(
                    predictor, parameters.astype(float), windows, rows
                )
            prediction_cols = [_as_column(output) for output in outputs.values()]
            columns = [*batch.select(base_schema.names).columns, *prediction_cols]
            yield pa.record_batch(columns, [*base_schema.names, *predictors]).filter(
                batch[IS_SAMPLE]
            )

    prediction_type = (
        DoubleType() if samples.shape.horizons == 1 else ArrayType(DoubleType())
    )
    added_fields = [StructField(name, prediction_type) for name in predictors]
    return samples.ordered().mapInArrow(
        score_partition, StructType([*base_schema, *added_fields])
    )


def _as_column(predictions: np.ma.MaskedArray) -> pa.Array:
    values = pa.array(predictions.ravel())
    if predictions.ndim == 1:
        return values
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, predictions.shape[1]), values
    )
