"""Tests for feature tables, outlier detection, splits, folds, scaling and lookback windows."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from marketframe.operators import outliers, scaling, splits, windows
from marketframe.operators.features import build_feature_table
from marketframe.operators.skew import salted_join
from marketframe.operators.windows import Samples, WindowShape, build_lookback_windows
from marketframe.plans.outliers import approx_outlier_fences, approx_outlier_filter
from marketframe.plans.samples import shuffled_folds
from marketframe.presets import AUTOML, LEAK_FREE, SEQUENCE
from marketframe.runs.inputs import MarketData
from marketframe.sources.landed import INTRADAY_VALUES, SCHEMAS, read_table
from marketframe.sources.market import (
    get_latest_bars,
    scan_intraday,
    scan_prices,
    scan_releases,
)
from marketframe.tables.features import get_features_table, refresh_features
from tests.builders import (
    CLOSES_SCHEMA,
    bar,
    collect_by_date,
    make_close_rows,
    day,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows

X = [10.0, 11.0, 9.0, 12.0, 12.0, 13.0]
CLOSE_COLUMNS = ["close_price"]


def test_rejects_unknown_target_column(spark, market):
    preset = replace(AUTOML, target_column="Open")
    with pytest.raises(ValueError, match="target column"):
        build_feature_table(
            scan_prices(spark, market), scan_releases(spark, market), preset
        )


def test_refresh_with_inserts_updates_and_deletes_matches_full_rebuild(
    spark, market, frame, store
):
    releases = scan_releases(spark, market)
    initial_bars = [bar(symbol, n, 10.0 + n % 4) for symbol in "AB" for n in range(40)]
    updates = [bar("A", 1, 30.0, fetched=1), bar("A", 39, None, fetched=1)]
    updates += [bar("C", n, 5.0 + n % 3, fetched=1) for n in range(30)]
    refresh_features(store, frame(SCHEMAS["price_bars"], initial_bars), releases)
    rebuilt = build_feature_table(
        get_latest_bars(frame(SCHEMAS["price_bars"], initial_bars + updates)), releases
    )
    expected = rebuilt.toArrow()
    for _ in range(2):
        refreshed = refresh_features(
            store, frame(SCHEMAS["price_bars"], updates), releases
        )
        assert_same_rows(refreshed, expected)
    assert collect_sorted_rows(refreshed.groupBy("symbol").count()) == [
        ("A", 10),
        ("B", 11),
        ("C", 3),
    ]


@pytest.mark.parametrize(
    "preset", [SEQUENCE, LEAK_FREE], ids=lambda preset: preset.name
)
def test_refresh_with_new_and_revised_releases_matches_full_rebuild(
    spark, market, store, preset
):
    raw_bars = read_table(spark, market, "price_bars")
    releases = scan_releases(spark, market)
    initial = refresh_features(
        store, raw_bars, releases.where("released_on < '2023-03-01'"), preset
    )
    refreshed = refresh_features(store, raw_bars.limit(0), releases, preset)
    assert_same_rows(
        refreshed, build_feature_table(get_latest_bars(raw_bars), releases, preset)
    )
    assert not refreshed.exceptAll(initial).isEmpty()


def test_refresh_handles_out_of_order_releases_and_skips_rewrite_on_replay(
    spark, market, store
):
    raw_bars = read_table(spark, market, "price_bars")
    releases = scan_releases(spark, market)
    refresh_features(store, raw_bars, releases.where("released_on >= '2022-10-01'"))
    for series in ("UNRATE", "GDP"):
        older_releases = releases.where(
            f"released_on < '2022-10-01' AND series_id = '{series}'"
        )
        refreshed = refresh_features(store, raw_bars.limit(0), older_releases)
    assert_same_rows(
        refreshed, build_feature_table(get_latest_bars(raw_bars), releases)
    )
    files_before = set(store.current_files())
    assert collect_sorted_rows(
        refresh_features(store, raw_bars.limit(0), releases)
    ) == collect_sorted_rows(refreshed)
    assert files_before <= set(store.current_files())


def test_null_revision_deletes_rows_unless_refresh_is_interrupted(
    frame, store, monkeypatch
):
    def make_releases(*rows):
        return frame(SCHEMAS["macro_observations"], rows)

    def raise_interrupted(*_):
        raise InterruptedError

    bars = frame(SCHEMAS["price_bars"], [bar("A", n, 10.0 + n % 4) for n in range(40)])
    constant_releases = [
        (name, day(n), 5.0, day(n + 1))
        for name in ("GDP", "UNRATE")
        for n in (0, 36, 60)
    ]
    initial_rows = collect_sorted_rows(
        refresh_features(store, bars, make_releases(*constant_releases))
    )
    null_revision = make_releases(("GDP", day(0), None, day(70)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "replace", raise_interrupted)
        refresh_features(store, bars.limit(0), null_revision)
    assert (
        collect_sorted_rows(store.read(get_features_table(SEQUENCE))) == initial_rows
        and len(initial_rows) == 11
    )
    assert (
        collect_sorted_rows(refresh_features(store, bars.limit(0), null_revision))
        == initial_rows[-3:]
    )


def test_mid_quarter_start_drops_only_warm_up_rows(spark, market):
    for preset in (SEQUENCE, LEAK_FREE):
        features = MarketData(market, ["WAVE"], start=day(315)).features(spark, preset)
        assert min(collect_sorted_rows(features, "bar_date")) == (day(315 + 25),)


def test_quartiles_are_interpolated(frame):
    bounds = outliers.iqr_bounds(
        frame(CLOSES_SCHEMA, make_close_rows([*X, None])), CLOSE_COLUMNS
    )
    assert collect_sorted_rows(bounds) == [
        ("A", "close_price", 6, 10.25, 12, 7.625, 14.625, 0)
    ]


def test_iqr_filter_keeps_boundary_values_and_nulls(frame):
    values = [-1.1, 2.0, 3.0, 4.0, 7.0, None]
    filtered = outliers.iqr_filter(
        frame(CLOSES_SCHEMA, make_close_rows(values) + make_close_rows([None], "B")),
        CLOSE_COLUMNS,
    )
    assert collect_sorted_rows(filtered, "close_price") == [
        (None,),
        (None,),
        (2,),
        (3,),
        (4,),
        (7,),
    ]


def test_approximate_quartiles_are_within_rank_error(spark, market):
    bars = scan_intraday(spark, market).toArrow().to_pandas()
    fences = approx_outlier_fences(spark, market).collect()
    assert {(row.symbol, row.column_name) for row in fences} == {
        (symbol, column) for symbol in ("BUSY", "QUIET") for column in INTRADAY_VALUES
    }
    for row in fences:
        values = bars[bars.symbol == row.symbol][row.column_name].dropna()
        (q1_low, q1_high), (q3_low, q3_high) = get_quartile_bounds(values)
        assert row.n_values == len(values)
        assert q1_low <= row.q1 <= q1_high and q3_low <= row.q3 <= q3_high
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)


def test_approximate_outlier_flags_are_consistent_with_quartile_error_bounds(
    spark, market
):
    flags = approx_outlier_filter(spark, market).drop("close_price")
    bars = scan_intraday(spark, market).join(flags, ["symbol", "bar_time"], "full")
    for _, rows in bars.toArrow().to_pandas().groupby("symbol"):
        is_definite_outlier = np.zeros(len(rows), bool)
        is_possible_outlier = np.zeros(len(rows), bool)
        for values in (
            rows[column] for column in INTRADAY_VALUES if rows[column].count()
        ):
            (q1_low, q1_high), (q3_low, q3_high) = get_quartile_bounds(values.dropna())
            is_definite_outlier |= is_iqr_outlier(values.to_numpy(), q1_low, q3_high)
            is_possible_outlier |= is_iqr_outlier(values.to_numpy(), q1_high, q3_low)
        assert (is_definite_outlier <= rows.is_outlier).all() and (
            rows.is_outlier <= is_possible_outlier
        ).all()


def get_quartile_bounds(values) -> list[tuple[float, float]]:
    sorted_values = np.sort(values)
    count = len(values)
    ranks = [
        (int((q - 0.001) * count), math.ceil((q + 0.001) * count) + 1)
        for q in (0.25, 0.75)
    ]
    return [
        (sorted_values[max(low, 1) - 1], sorted_values[min(high, count) - 1])
        for low, high in ranks
    ]


def is_iqr_outlier(values: np.ndarray, q1: float, q3: float) -> np.ndarray:
    return (values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))


def test_salted_join_spreads_hot_key_across_partitions(spark, frame, scattered):
    skewed_df = spark.range(1000).withColumn(
        "key", when(col("id") < 990, "hot").otherwise("cold")
    )
    key_counts = frame("key string, size long", [("hot", 990), ("cold", 10)])
    joined = salted_join(
        skewed_df, key_counts, "key", "size", spread_by="id", rows_per_task=20
    )
    assert collect_sorted_rows(joined, "id", "size") == [
        (n, 990 if n < 990 else 10) for n in range(1000)
    ]
    assert max(
        collect_sorted_rows(joined.groupBy(spark_partition_id()).count(), "count")
    ) < (400,)


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(frame):
    df = frame(CLOSES_SCHEMA, make_close_rows(X) + make_close_rows([0.1] * 7, "FLAT"))
    scalers = scaling.fit_scaler(df, CLOSE_COLUMNS)
    statistics = scaling.scaler_statistics(scalers)
    varying_stats, constant_stats = collect_sorted_rows(
        statistics, "symbol", "mean_value", "scale_value"
    )
    assert varying_stats[1:] == pytest.approx((11.166667, 1.343710)) and constant_stats[
        1:
    ] == (0.1, 1)
    scaled = scaling.standardize(df, scalers, CLOSE_COLUMNS)
    restored = scaling.unstandardize(
        scaled, scalers, "close_price", {"close_price": "close_price"}
    )
    assert_same_rows(restored, df)


def test_train_size_rounds_down_and_tail_is_capped_at_row_count(frame):
    df = frame(CLOSES_SCHEMA, make_close_rows(X))
    assert (
        collect_by_date(splits.chronological_split(df), "split_name")
        == ["train"] * 4 + ["test"] * 2
    )
    assert collect_by_date(splits.tail_rows(df, 2), "close_price") == X[-2:]
    assert collect_by_date(splits.tail_rows(df, 21), "close_price") == X


def test_expanding_folds_use_equal_sized_trailing_validation_blocks(frame):
    df = frame(
        CLOSES_SCHEMA,
        make_close_rows([1.0] * 25) + make_close_rows([1.0] * 10, "SHORT"),
    )
    result = df.withColumn("fold", splits.expanding_fold(10)).dropna()
    assert collect_by_date(result, "fold") == [-1] * 5 + sorted([*range(10)] * 2)


def test_shuffled_folds_are_balanced_randomized_and_independent_of_other_symbols(
    spark, market
):
    result = shuffled_folds(spark, market)
    for _, rows in (
        result.toArrow().to_pandas().sort_values("bar_date").groupby("symbol")
    ):
        folds, count = rows.fold.to_numpy(), len(rows)
        assert (rows.symbol_rows == count).all() and folds.sum() == count // 2
        if count >= 200:
            assert 0.25 < folds[: count // 2].mean() < 0.75
            assert 0.25 < (folds[1:] == folds[:-1]).mean() < 0.75
    wave_folds = result.where("symbol = 'WAVE'")
    wave_bars = scan_prices(spark, market, ["WAVE"]).repartition(3)
    assert collect_by_date(splits.shuffled_folds(wave_bars), "fold") == collect_by_date(
        wave_folds, "fold"
    )
    assert collect_by_date(
        splits.shuffled_folds(wave_bars, seed=1), "fold"
    ) != collect_by_date(wave_folds, "fold")


@pytest.fixture
def split_rows(frame):
    split_names = ["train"] * 3 + ["test"] * 2
    rows = [
        ("A", day(n), name, float(n), -float(n)) for n, name in enumerate(split_names)
    ]
    return frame(
        "symbol string, bar_date date, split_name string, x double, y double", rows
    )


def test_window_contains_preceding_rows_from_same_split(split_rows):
    samples = Samples.cut(split_rows, ["x", "y"], "x", steps=2)
    assert collect_sorted_rows(samples.nested()) == [
        ("A", day(2), "train", [[0, 0], [1, -1]], 2)
    ]
    flat = windows.flatten_windows(samples.nested())
    assert collect_sorted_rows(flat, "lag_values") == [([0, 0, 1, -1],)]
    assert_same_rows(windows.unflatten_windows(flat, samples.shape), samples.nested())
    for numbered, names in ((False, "x_0 y_0 x_1 y_1"), (True, "C1 C2 C3 C4")):
        wide = windows.expand_lag_columns(flat, samples.shape, numbered)
        assert collect_sorted_rows(wide, *names.split(), "label") == [(0, 0, 1, -1, 2)]


def test_forecast_window_ends_at_latest_row(split_rows):
    samples = Samples.upcoming(split_rows, WindowShape(2, ("x",)))
    assert collect_sorted_rows(samples.frame(), "window_start", "window_end", "y") == [
        (day(3), day(4), -4)
    ]
    assert collect_by_date(samples.with_windows(), "lookback")[-1] == [[3], [4]]
    assert Samples.upcoming(split_rows, WindowShape(6, ("x",))).frame().isEmpty()


def test_window_with_null_value_raises(split_rows):
    df_with_null = split_rows.withColumn("y", nullif("y", lit(-1.0)))
    with pytest.raises(PySparkException, match="malformed window for A"):
        build_lookback_windows(df_with_null, ["x", "y"], "x", steps=2).collect()
