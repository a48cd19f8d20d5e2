"""Parallel training and scoring of one small network per symbol.

Each symbol has at most one sample per day, so its group fits in a single task regardless of the
number of symbols.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketframe.models.networks import Dense, adam_step, mini_batches
from marketframe.models.neural import build_network
from marketframe.models.settings import Feedforward
from marketframe.models.windowing import window_views, with_history
from marketframe.operators.windows import IS_SAMPLE, Samples
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

MODELS_SCHEMA = (
    "symbol string, train_samples long, widths array<long>, weights array<double>"
)
PREDICTIONS_SCHEMA = (
    "symbol string, bar_date date, split_name string, label double, train_samples long, "
    "prediction double"
)

# Ridge penalty used to refit the output layer after the final epoch.
OUTPUT_PENALTY = 1.0


def fit_per_symbol(samples: Samples, setting: Feedforward) -> DataFrame:
    """Fit a model on each symbol's own 'train' samples and return one row per symbol."""
    steps = samples.shape.steps
    network = build_network(setting, samples.shape)
    hyperparams = (
        setting.epochs,
        setting.batch_size,
        setting.learning_rate,
        setting.seed,
    )

    def fit_symbol(rows: pa.Table) -> pa.Table:
        train, windows = _extract_samples(rows, steps)
        labels = train["label"].to_numpy()
        weights = (
            _train(network, windows, labels, *hyperparams)
            if len(train)
            else np.zeros(0)
        )
        model = {
            "train_samples": [len(train)],
            "widths": [network.widths],
            "weights": [weights],
        }
        return pa.table({"symbol": rows["symbol"][:1], **model})

    models_df = (
        samples.training()
        .rows.groupBy("symbol")
        .applyInArrow(fit_symbol, MODELS_SCHEMA)
    )
    return models_df.filter("train_samples > 0")


def predict_per_symbol(samples: Samples, models_df: DataFrame) -> DataFrame:
    """Score each sample with its symbol's model. Symbols without a model are skipped."""
    steps = samples.shape.steps

    def predict_symbol(rows: pa.Table, model: pa.Table) -> pa.Table:
        scored = rows[:0]
        train_count = 0
        predictions = np.zeros(0)
        if len(rows) and len(model):
            scored, windows = _extract_samples(rows, steps)
            network = Dense(tuple(model["widths"][0].as_py()))
            predictions = network.predict(
                model["weights"][0].values.to_numpy(), windows
            )
            train_count = model["train_samples"][0].as_py()
        scored = scored.select(["symbol", "bar_date", "split_name", "label"])
        scored = scored.append_column(
            "train_samples", pa.array(np.full(len(scored), train_count))
        )
        return scored.append_column("prediction", pa.array(predictions))

    cogrouped = samples.rows.groupBy("symbol").cogroup(models_df.groupBy("symbol"))
    return cogrouped.applyInArrow(predict_symbol, PREDICTIONS_SCHEMA)


def _extract_samples(rows: pa.Table, steps: int) -> tuple[pa.Table, np.ndarray]:
    """Return one symbol's sample rows and their windows."""
    sorted_rows, values = next(with_history([rows.sort_by("bar_date")], steps))
    sample_indices = np.flatnonzero(sorted_rows[IS_SAMPLE])
    return sorted_rows.take(sample_indices), window_views(values, steps)[sample_indices]


def _train(
    network, windows, labels, epochs, batch_size, learning_rate, seed
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    state = network.initial_state(rng, np.float64)
    step = 0
    for _ in range(epochs):
        for indices in mini_batches(np.arange(len(labels)), batch_size, rng):
            step += 1
            _, gradient = network.gradient(
                state[0], windows[indices], labels[indices], rng
            )
            adam_step(state, gradient, step, learning_rate)
    # A short history gives Adam few steps, so compensate by solving the output layer exactly.
    network.solve_output_layer(state[0], windows, labels, OUTPUT_PENALTY)
    return state[0]
