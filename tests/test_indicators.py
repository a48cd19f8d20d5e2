"""Test indicators against hand-computed values and check that both series layouts agree."""

import math
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from marketframe.functions.numeric import gain_loss
from marketframe.operators import indicators, series, smoothing
from marketframe.operators.series import (
    ChunkedSeries,
    SinglePartitionSeries,
    choose_layout,
    add_global_row_number,
)
from marketframe.operators.smoothing import ExponentialAverage
from tests.builders import (
    CLOSES_SCHEMA,
    collect_by_date,
    make_close_rows,
    day,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows

X = [10.0, 11.0, 9.0, 12.0, 12.0, 13.0]
VALUES_WITH_NULLS = [None, 1.0, None, 3.0, 4.0]
CHUNK_STRATEGY = st.lists(st.just(math.nan) | st.floats(-1e3, 1e3), min_size=1)


@pytest.mark.parametrize(
    ("operator", "options", "values", "column", "expected"),
    [
        (
            indicators.sma,
            {"rows": 2},
            VALUES_WITH_NULLS,
            "sma",
            [None, None, None, None, 3.5],
        ),
        (indicators.diff, {}, X, "price_change", [None, 1, -2, 3, 0, 1]),
        (
            indicators.daily_return,
            {},
            [2.0, 0.0, 1.0, 3.0],
            "daily_return",
            [None, -1, None, 2],
        ),
        (
            indicators.cumulative_return,
            {},
            X,
            "cumulative_return",
            [None, 1.1, 0.9, 1.2, 1.2, 1.3],
        ),
        (
            indicators.rolling_std,
            {"rows": 3},
            X[:4],
            "rolling_std",
            [None, None, 1, 1.527525],
        ),
        (
            indicators.ema_adjusted,
            {"span": 3},
            X[:4],
            "ema",
            [10, 10.666667, 9.714286, 10.933333],
        ),
        (
            indicators.ema_adjusted,
            {"span": 7},
            VALUES_WITH_NULLS,
            "ema",
            [None, 1, 1, 2.28, 3.071942],
        ),
        (
            indicators.ema_recursive,
            {"alphas": {"y": 0.5}},
            X[:4],
            "y",
            [10, 10.5, 9.75, 10.875],
        ),
        (
            indicators.ema_recursive,
            {"alphas": {"y": 0.25}},
            VALUES_WITH_NULLS[:4],
            "y",
            [None, 1, 1, 1.615385],
        ),
        (
            indicators.rsi,
            {},
            X,
            "rsi",
            [None, 100, 86.666667, 89.029536, 89.029536, 89.732925],
        ),
        (indicators.rsi, {}, [5.0] * 3, "rsi", [None] * 3),
        (
            indicators.macd,
            {},
            X[:5],
            "macd_hist",
            [0, 0.063818, -0.027309, 0.108376, 0.187409],
        ),
    ],
)
def test_known_values(frame, operator, options, values, column, expected):
    result = operator(frame(CLOSES_SCHEMA, make_close_rows(values)), **options)
    assert collect_by_date(result, column) == pytest.approx(expected, abs=1e-6)


def test_gain_loss_preserves_nulls(frame):
    changes = frame("change double", [(None,), (-2.0,), (3.0,)])
    gain, loss = gain_loss("change")
    result = changes.select("change", gain.alias("gain"), loss.alias("loss"))
    assert collect_sorted_rows(result) == [(None, None, None), (-2, 0, 2), (3, 3, 0)]


def test_vwap_is_null_before_first_volume_and_includes_volume_with_null_close(frame):
    trades = [(5.0, 0.0), (10.0, 1.0), (None, 1.0), (10.0, None), (20.0, 2.0)]
    bars = frame(
        f"{CLOSES_SCHEMA}, volume double",
        [("A", day(n), *row) for n, row in enumerate(trades)],
    )
    assert collect_by_date(indicators.vwap(bars), "vwap") == [
        None,
        10,
        None,
        None,
        12.5,
    ]


def test_constant_closes_are_inside_zero_width_bollinger_bands(frame):
    bands = indicators.add_bollinger_bands(
        frame(CLOSES_SCHEMA, make_close_rows([0.1] * 20))
    )
    result = bands.withColumn("position", indicators.band_position()).dropna()
    assert collect_sorted_rows(result, "ma20", "std20", "position") == [
        (0.1, 0, "inside")
    ]


def compute_average_row_by_row(
    values: list[float], average: ExponentialAverage
) -> list[float]:
    ema, weight, results = math.nan, 0.0, []
    for value in values:
        weight *= 1 - average.alpha
        if not math.isnan(value):
            new_weight = 1 if average.adjusted else average.alpha
            ema = (
                value
                if math.isnan(ema)
                else (weight * ema + new_weight * value) / (weight + new_weight)
            )
            weight = weight + 1 if average.adjusted else 1.0
        results.append(ema)
    return results


@hypothesis_settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(CHUNK_STRATEGY, min_size=2, max_size=6),
    st.floats(0.01, 0.99),
    st.booleans(),
)
def test_ema_merge_is_associative_for_any_chunk_boundaries(chunks, alpha, adjusted):
    average, (*earlier_chunks, last_chunk) = ExponentialAverage(alpha, adjusted), map(
        np.array, chunks
    )

    def compute_local_ema(values: np.ndarray) -> np.ndarray:
        return average.local(values, np.zeros(len(values), int))

    summaries = [
        average.summary(chunk, compute_local_ema(chunk)) for chunk in earlier_chunks
    ]
    left_fold = reduce(average.merge, summaries)
    right_fold = reduce(
        lambda acc, summary: average.merge(summary, acc), reversed(summaries)
    )
    expected = compute_average_row_by_row(sum(chunks, []), average)[-len(last_chunk) :]
    for state in (left_fold, right_fold):
        np.testing.assert_allclose(
            average.resume(state, last_chunk, compute_local_ema(last_chunk)),
            expected,
            atol=1e-8,
        )


@pytest.fixture
def ragged_bars(frame):
    rng, rows = np.random.default_rng(3), []
    for symbol, count in (("HOT", 400), ("A", 1), ("B", 23), ("Z", 60)):
        for offset in range(count):
            is_missing = offset < 2 or 120 < offset < 290 or rng.random() < 0.03
            close = (
                None
                if is_missing
                else 0.0 if offset == 380 else float(rng.uniform(9, 11))
            )
            rows.append((symbol, day(offset), close, float(rng.integers(0, 4))))
    return frame(
        f"{CLOSES_SCHEMA}, volume double", [rows[i] for i in rng.permutation(len(rows))]
    )


@pytest.mark.parametrize(
    "layout", [ChunkedSeries(chunk_rows=19), SinglePartitionSeries()]
)
def test_results_are_independent_of_layout_partitioning_and_block_size(
    ragged_bars, request, monkeypatch, layout
):
    expected = indicators.add_all_indicators(ragged_bars).toArrow()
    request.getfixturevalue("scattered")
    monkeypatch.setattr(smoothing, "BLOCK_ROWS", 12)
    assert_same_rows(indicators.add_all_indicators(ragged_bars, layout), expected)


def test_indicators_are_independent_of_future_bars_and_other_symbols(ragged_bars):
    in_subset = (col("symbol") == "HOT") & (col("bar_date") < day(100))
    result = indicators.add_all_indicators(ragged_bars).filter(in_subset)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        indicators.add_all_indicators(ragged_bars.filter(in_subset))
    )


def test_series_stay_partitioned_by_symbol_after_adaptive_broadcast_join(
    ragged_bars, scattered, settings
):
    settings({"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"})
    joined = ragged_bars.join(ragged_bars.select("symbol"), "symbol", "left_semi")
    assert_same_rows(indicators.rsi(joined), indicators.rsi(ragged_bars))


def test_empty_input_returns_no_rows(frame):
    assert indicators.add_all_indicators(
        frame(f"{CLOSES_SCHEMA}, volume double", []), ChunkedSeries()
    ).isEmpty()


def test_chunked_series_limits_chunk_size(ragged_bars):
    chunk_sizes = (
        ChunkedSeries(chunk_rows=25)
        .prepare(ragged_bars)
        .groupBy("symbol", series.CHUNK)
        .count()
    )
    assert max(collect_sorted_rows(chunk_sizes, "count")) == (25,)


def test_rejects_lookback_larger_than_chunk_size(ragged_bars):
    with pytest.raises(ValueError, match="chunk_rows"):
        indicators.sma(ragged_bars, rows=50, series=ChunkedSeries(chunk_rows=10))


def test_global_row_numbers_are_contiguous_across_partitions(spark, scattered):
    numbered, count = add_global_row_number(
        spark.range(200).repartition(5), [desc("id")], "number"
    )
    assert count == 200
    assert collect_sorted_rows(numbered) == [
        (value, 199 - value) for value in range(200)
    ]


def test_choose_layout_uses_longest_series_length(ragged_bars, monkeypatch):
    assert isinstance(
        choose_layout(ragged_bars, ["symbol"], ["bar_date"]), SinglePartitionSeries
    )
    monkeypatch.setattr(series, "WHOLE_SERIES_ROWS", 399)
    assert isinstance(
        choose_layout(ragged_bars, ["symbol"], ["bar_date"]), ChunkedSeries
    )
