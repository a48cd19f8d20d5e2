"""Tests for neural network forward and backward passes and sharded training."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from marketframe.models import networks, neural, shards, windowing
from marketframe.models.base import FitSpec
from marketframe.models.fitting import (
    fit_all,
    fit_model,
    load_model,
)
from marketframe.models.networks import Dense, StackedLstm
from marketframe.models.per_symbol import fit_per_symbol, predict_per_symbol
from marketframe.models.settings import Boosting, Feedforward, Forest, Recurrent
from marketframe.operators.splits import chronological_split
from marketframe.operators.windows import Samples
from tests.builders import collect_by_date, day, collect_sorted_rows
from tests.compare import assert_same_rows

FEEDFORWARD = Feedforward(
    units=8, layers=1, batch_size=16, epochs=3, learning_rate=0.02
)
LSTM = Recurrent(units=3, batch_size=32, epochs=2, learning_rate=0.02)


@pytest.mark.parametrize("outputs", [1, 3])
@pytest.mark.parametrize("is_dense", [True, False], ids=["dense", "lstm"])
def test_gradients_match_finite_differences(is_dense, outputs):
    network = (
        Dense((12, 5, 4, outputs))
        if is_dense
        else StackedLstm(3, 4, 0.3, 0.01, outputs)
    )
    rng = np.random.default_rng(0)
    windows = rng.normal(size=(6, 4, 3))
    labels = rng.normal(size=network.prediction_shape(6))
    labels.reshape(6, outputs)[4:, 1:] = np.nan
    weights = network.initial_weights(rng)
    weights += rng.normal(0, 0.1, len(weights))

    def loss_and_gradient(params: np.ndarray):
        return network.gradient(params, windows, labels, np.random.default_rng(1))

    perturbations = 1e-6 * np.eye(len(weights))
    loss_diffs = [
        loss_and_gradient(weights + h)[0] - loss_and_gradient(weights - h)[0]
        for h in perturbations
    ]
    np.testing.assert_allclose(
        loss_and_gradient(weights)[1], np.array(loss_diffs) / 2e-6, atol=1e-7
    )


@pytest.mark.parametrize("steps", [1, 2, 21])
def test_lstm_vectorizes_layers_and_reuses_buffers_across_batches(steps, monkeypatch):
    network = StackedLstm(3, 4, 0.3, 0.01)
    rng = np.random.default_rng(0)
    calls = []
    weights = network.initial_weights(rng)
    gradient_fn = network.gradient_function()
    original_tanh = np.tanh

    def tanh_spy(*args, **kwargs):
        calls.append(args)
        return original_tanh(*args, **kwargs)

    monkeypatch.setattr(np, "tanh", tanh_spy)
    for size in (6, 5, 6, 6):
        batch = weights, rng.normal(size=(size, steps, 3)), rng.normal(size=size)
        expected = network.gradient(*batch, np.random.default_rng(size))
        calls.clear()
        np.testing.assert_equal(
            gradient_fn(*batch, np.random.default_rng(size)), expected
        )
        assert len(calls) == 2 * (steps + 2)


def test_lstm_matches_reference_equations():
    network = StackedLstm(3, 4, 0.5, 0.01)
    rng = np.random.default_rng(0)
    weights = network.initial_weights(rng)
    window = rng.normal(size=(5, 3))
    *layers, head, head_bias, output, output_bias = network.unpack(weights)
    sequence = window
    for kernel, recurrent, bias in zip(layers[::3], layers[1::3], layers[2::3]):
        hidden = np.zeros(4)
        cell = np.zeros(4)
        outputs = []
        for row in sequence:
            preactivations = (kernel @ row + recurrent @ hidden + bias[:, 0]).reshape(
                4, 4
            )
            output_gate, input_gate, forget_gate = 1 / (1 + np.exp(-preactivations[:3]))
            cell = forget_gate * cell + input_gate * np.tanh(preactivations[3])
            outputs.append(hidden := output_gate * np.tanh(cell))
        sequence = outputs
    expected = output @ (head @ hidden + head_bias[:, 0]) + output_bias[0]
    assert head.shape == (25, 4) and len(layers) == 9
    np.testing.assert_allclose(network.predict(weights, window[None]), expected)


@pytest.fixture
def waves(frame):
    """Return a train/test split of three noisy sine waves and one series too short to yield samples."""
    rng = np.random.default_rng(5)
    rows = [
        (symbol, day(n), np.sin(n / 5 + phase) + rng.normal(0, 0.02), rng.normal())
        for phase, (symbol, count) in enumerate(
            {"A": 400, "B": 300, "C": 200, "D": 3}.items()
        )
        for n in range(count)
    ]
    return chronological_split(
        frame("symbol string, bar_date date, x double, noise double", rows)
    )


def cut(df) -> Samples:
    return Samples.cut(df, ["x", "noise"], "x", steps=6)


def test_multi_horizon_labels_do_not_cross_split_boundary(frame):
    rows = [("A", day(n), "train" if n < 5 else "test", float(n)) for n in range(8)]
    df = frame("symbol string, bar_date date, split_name string, x double", rows)
    samples = Samples.cut(df, ["x"], "x", steps=2).looking_ahead(3)
    labels = [[2, 3, 4], [3, 4, None], [4, None, None], [7, None, None]]
    assert collect_by_date(samples.frame(), "label") == labels
    with pytest.raises(ValueError, match="one output"):
        fit_model(samples, Forest())


def test_multi_output_model_learns_each_horizon(waves):
    samples = cut(waves).looking_ahead(8)
    model = fit_model(samples, replace(FEEDFORWARD, epochs=5), patience=5)
    held_out = (
        model.predict(samples).filter("split_name = 'test'").toArrow().to_pydict()
    )
    errors = np.array(held_out["prediction"]) - np.array(held_out["label"], float)
    assert (np.sqrt(np.nanmean(errors**2, axis=0)) < 0.2).all()
    assert model.epochs[-1].val_loss == pytest.approx(np.nanmean(errors**2), rel=1e-3)


@pytest.mark.parametrize(
    "setting", [Forest(trees=3, depth=3), Boosting(trees=2, depth=3), FEEDFORWARD, LSTM]
)
def test_save_load_round_trip_preserves_predictions(spark, waves, tmp_path, setting):
    model = fit_model(cut(waves), setting)
    model.save(spark, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.setting == setting
    assert collect_sorted_rows(loaded.predict(cut(waves))) == collect_sorted_rows(
        model.predict(cut(waves))
    )
    with pytest.raises(ValueError, match="The model needs"):
        loaded.predict(Samples.cut(waves, ["noise", "x"], "x", steps=6))


def test_weights_are_independent_of_partitioning_test_rows_and_other_fits(
    waves, request
):
    expected = fit_model(cut(waves), FEEDFORWARD).weights
    request.getfixturevalue("scattered")
    modified_df = waves.withColumn("x", expr("if(split_name = 'test', 99, x)"))
    samples = cut(modified_df).with_fold(expr("if(split_name = 'train', 0, 1)"))
    _, model = fit_all(samples, [FitSpec(LSTM, (0, 1)), FitSpec(FEEDFORWARD, (0,))])
    np.testing.assert_array_equal(model.weights, expected)


def test_multiple_shards_and_slices_use_each_sample_once(waves, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SHARD_SAMPLES", 180)
    monkeypatch.setattr(shards, "SLICE_SAMPLES", 100)
    driver_reduce_model = fit_model(cut(waves), FEEDFORWARD)
    monkeypatch.setattr(shards, "FAN_IN", 2)
    tree_reduce_model = fit_model(cut(waves), FEEDFORWARD)
    np.testing.assert_allclose(
        tree_reduce_model.weights, driver_reduce_model.weights, atol=1e-5
    )
    first, *_, last = tree_reduce_model.epochs
    assert (
        first.train_samples
        == last.train_samples
        == cut(waves).training().frame().count()
    )
    assert last.loss < first.loss / 2


def test_weights_depend_on_shard_size_not_parallelism(spark, waves, monkeypatch):
    def fit_weights(parallelism: int) -> np.ndarray:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        return fit_model(cut(waves), replace(FEEDFORWARD, shard_samples=100)).weights

    np.testing.assert_array_equal(
        small_cluster_weights := fit_weights(4), fit_weights(64)
    )
    assert (small_cluster_weights != fit_model(cut(waves), FEEDFORWARD).weights).any()


def test_predictions_stay_bounded_for_extreme_feature_values(waves):
    outlier_df = waves.withColumn("noise", expr("if(split_name = 'test', 1e12, noise)"))
    predictions = fit_model(cut(outlier_df), FEEDFORWARD).predict(cut(outlier_df))
    assert predictions.agg(F.max(F.abs("prediction"))).first()[0] < 100


def test_early_stopping_after_two_epochs_without_improvement(waves):
    opposite_labels_df = waves.withColumn(
        "y", expr("if(split_name = 'train', 50, -50)").cast("double")
    )
    samples = Samples.cut(opposite_labels_df, ["x"], "y", steps=6)
    model = fit_model(samples, Feedforward(units=4, epochs=10), patience=2)
    assert [epoch.improved for epoch in model.epochs] == [True, False, False]


@pytest.mark.parametrize("setting", [Forest(), FEEDFORWARD])
def test_fit_without_samples_raises(waves, setting):
    with pytest.raises(ValueError, match="no samples"):
        fit_model(cut(waves.filter("symbol = 'D'")), setting)


def test_per_symbol_model_is_independent_of_other_symbols(waves):
    single_sample_df = waves.filter((col("symbol") == "C") & (col("bar_date") < day(7)))
    subset = cut(waves.filter("symbol = 'B'").union(single_sample_df))
    models = fit_per_symbol(subset, FEEDFORWARD)
    assert collect_sorted_rows(models, "symbol", "train_samples") == [
        ("B", 234),
        ("C", 1),
    ]
    assert (
        collect_sorted_rows(models)[0]
        == collect_sorted_rows(fit_per_symbol(cut(waves), FEEDFORWARD))[1]
    )
    scored = predict_per_symbol(cut(waves), models)
    assert collect_sorted_rows(scored.groupBy("symbol").agg(F.count("prediction"))) == [
        ("B", 288),
        ("C", 188),
    ]


def test_training_scans_input_once_and_persists_one_rdd(spark, waves):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def count_cached_rdds() -> int:
        return len(spark.sparkContext._jsc.getPersistentRDDs())

    samples = cut(waves.mapInArrow(count_rows, waves.schema)).with_fold(lit(0))
    cached_before = count_cached_rdds()
    with shards.sharded(samples, 200) as dataset:
        (model,) = neural.fit_on_shards(dataset, [FitSpec(FEEDFORWARD, (0,))])
        assert (dataset.count, count_cached_rdds()) == (4, cached_before + 1)
    assert (rows_read.value, model.epochs[-1].train_samples, count_cached_rdds()) == (
        903,
        864,
        cached_before,
    )


def test_shard_states_are_serialized_as_float32(waves, monkeypatch):
    original_add_up, bytes_per_row = shards.add_up, []

    def add_up_spy(partial_sums, *args):
        table = partial_sums.toArrow()
        bytes_per_row.append(table.nbytes / len(table))
        return original_add_up(partial_sums, *args)

    monkeypatch.setattr(shards, "add_up", add_up_spy)
    model = fit_model(cut(waves), replace(FEEDFORWARD, epochs=1, shard_samples=200))
    assert max(bytes_per_row) < 3 * model.weights.nbytes + 100


@pytest.mark.parametrize("at_once", [1, 3])
def test_weighted_sum_of_means_preserves_precision(frame, at_once):
    means = np.random.default_rng(0).random((3, 5), np.float32)
    counts = np.array([25_601.0, 0, 7])
    batches = [
        shards.build_partial_sum_row(0, k, counts[k : k + 1], means[k])
        for k in range(3)
    ]
    partial_sums = frame(
        shards.SUMS_SCHEMA, [batch.to_pylist()[0].values() for batch in batches]
    )
    (total,) = shards.add_up(partial_sums, 1, 3, at_once)
    np.testing.assert_array_equal(total, [25_608, *(counts @ means.astype(float))])


def test_lstm_views_are_cached_and_reflect_weight_updates(monkeypatch):
    network = StackedLstm(3, 4, 0.3, 0.01)
    rng = np.random.default_rng(0)
    calls = []
    gradient_fn = network.gradient_function()
    original_places = networks._Sweep._places

    def places_spy(sweep, wavefront):
        calls.append(wavefront)
        return original_places(sweep, wavefront)

    monkeypatch.setattr(networks._Sweep, "_places", places_spy)
    for iteration in range(3):
        batch = (
            network.initial_weights(rng),
            rng.normal(size=(6, 5, 3)),
            rng.normal(size=6),
        )
        expected = network.gradient(*batch, np.random.default_rng(iteration))
        calls.clear()
        np.testing.assert_equal(
            gradient_fn(*batch, np.random.default_rng(iteration)), expected
        )
        assert bool(calls) == (iteration == 0)


@pytest.mark.parametrize(
    ("room", "trained"), [(2**20, [1, 1, 1, 1]), (0, [1, 1, 2, 1, 1])]
)
def test_fits_reuse_common_epochs(waves, monkeypatch, room, trained):
    settings = [replace(LSTM, epochs=count) for count in (2, 3, 1)]
    specs = [
        FitSpec(setting, (0,))
        for setting in [*settings, replace(LSTM, epochs=1, dropout_rate=0.1)]
    ]
    original_add_up = shards.add_up
    models_per_pass = []

    def add_up_spy(partial_sums, num_vectors, *args):
        models_per_pass.append(num_vectors)
        return original_add_up(partial_sums, num_vectors, *args)

    with shards.sharded(cut(waves).with_fold(lit(0)), 400) as dataset:
        dataset_args = dataset.strips, dataset.count, dataset.slices, dataset.shape
        expected_models = [
            next(neural.fit_on_shards(shards.ShardedDataset(*dataset_args), [spec]))
            for spec in specs
        ]
        monkeypatch.setattr(shards, "add_up", add_up_spy)
        monkeypatch.setattr(shards, "KEPT_STATE_BYTES", room, raising=False)
        actual_models = [
            *neural.fit_on_shards(dataset, specs[:1]),
            *neural.fit_on_shards(dataset, specs[1:]),
        ]
    assert models_per_pass == trained
    for actual, expected in zip(actual_models, expected_models, strict=True):
        np.testing.assert_array_equal(actual.weights, expected.weights)
        assert actual.epochs == expected.epochs


@pytest.mark.parametrize("steps", [1, 2, 21])
@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_scoring_batches_reuse_buffers_without_leaking_state(monkeypatch, steps, dtype):
    network = StackedLstm(3, 4, 0.3, 0.01)
    rng = np.random.default_rng(0)
    allocated_batch_sizes = []
    weights = network.initial_weights(rng).astype(dtype)
    original_sweep = networks._Sweep
    windows = rng.normal(size=(17, steps, 3)).astype(dtype)
    expected = [
        network.predict(weights, batch) for batch in np.split(windows, [5, 10, 15])
    ]

    def sweep_spy(shape, *args):
        allocated_batch_sizes.append(shape[0])
        return original_sweep(shape, *args)

    monkeypatch.setattr(networks, "_Sweep", sweep_spy)
    monkeypatch.setattr(windowing, "SCORING_BATCH", 5)
    actual = windowing.forward(network, weights, windows, np.arange(17))
    np.testing.assert_array_equal(actual, np.concatenate(expected))
    assert allocated_batch_sizes == [5, 2]


def test_scoring_tasks_return_only_sample_rows_without_feature_columns(
    waves, monkeypatch
):
    model = fit_model(cut(waves), replace(FEEDFORWARD, epochs=1))
    outputs = []
    original_map_in_arrow = type(waves).mapInArrow

    def map_in_arrow_spy(*args):
        outputs.append(original_map_in_arrow(*args))
        return outputs[-1]

    monkeypatch.setattr(type(waves), "mapInArrow", map_in_arrow_spy)
    model.predict(cut(waves))
    assert outputs[-1].columns == [
        "symbol",
        "bar_date",
        "split_name",
        "label",
        "prediction",
    ]
    assert_same_rows(outputs[-1].drop("prediction"), cut(waves).frame())
