"""Streaming output matches batch output regardless of micro-batch boundaries and restarts."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketframe import quick
from marketframe.operators.indicators import add_smoothed_indicators
from marketframe.plans import streams_sql
from marketframe.sources.landed import SCHEMAS, read_table
from marketframe.sources.store import Store
from marketframe.streaming import intraday
from tests.builders import bar, day, timestamp_at, collect_sorted_rows, write_rows
from tests.compare import assert_same_rows, run_sql


def intraday_bar(bar_index: int, close: float, revision: int = 0) -> tuple:
    """Build an intraday bar row, with timestamps spaced at five bars per day."""
    return (
        "A",
        timestamp_at(bar_index * 4.8),
        *[close] * 4,
        1.0,
        timestamp_at(1000 + revision),
    )


def make_chronological_batches(downloads_df) -> list:
    """Split downloads into chronological batches whose boundaries cover edge cases.

    One ends on a null close, one ends on a Saturday, and one holds only the Sunday of a new month.
    """
    day_ranges = [(0, 100), (101, 117), (118, 118), (119, 605), (606, 999)]
    return [
        downloads_df.filter(col("bar_date").between(day(start), day(end)))
        for start, end in day_ranges
    ]


def test_late_correction_retracts_alert_and_lowers_daily_high(frame, store):
    def process_batch(*bars: tuple) -> list[tuple]:
        intraday.update_band_alerts(store, frame(SCHEMAS["intraday_bars"], bars))
        return collect_sorted_rows(
            store.read(intraday.BAND_ALERTS), "close_price", "band_position"
        )

    spikes = {43: 11.0, 70: 9.0}
    history = [intraday_bar(n, spikes.get(n, 10.0)) for n in range(75)]
    assert process_batch(*history) == [(9, "below"), (11, "above")]
    assert process_batch(intraday_bar(24, 50.0, revision=1)) == [
        (9, "below"),
        (50, "above"),
    ]
    assert process_batch(intraday_bar(24, 10.0, revision=2)) == [
        (9, "below"),
        (11, "above"),
    ]
    assert max(collect_sorted_rows(store.read(intraday.DAILY_BARS), "high_price")) == (
        11,
    )


def test_out_of_order_micro_batches_match_single_batch_alerts(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("marketframe.operators.series.WHOLE_SERIES_ROWS", 0)
    store = Store(spark)
    rng = np.random.default_rng(2)
    bars = [
        intraday_bar(n, float(close))
        for n, close in enumerate(rng.standard_t(2, 400).cumsum())
    ]
    write_rows(tmp_path / "intraday_bars.parquet", "intraday_bars", bars)
    late_batches = [
        [bars[n] for n in indices]
        for indices in ((0, 104, 209, 399), (54, 150, 155, 301))
    ]
    for batch in (
        [row for row in bars if row not in late_batches[0] + late_batches[1]],
        *late_batches,
    ):
        intraday.update_band_alerts(store, frame(SCHEMAS["intraday_bars"], batch))
    alerts_df = store.read(intraday.BAND_ALERTS).drop("bar_date")
    assert_same_rows(alerts_df, run_sql(streams_sql.BAND_ALERTS, str(tmp_path)))


def test_streaming_forecasts_match_batch_forecasts(spark, market):
    forecasts = quick.stream_model_scoring(spark, market).collect()
    assert len(forecasts) == 3
    for row in forecasts:
        assert row.forecast_open == pytest.approx(row.batch_forecast_open, rel=1e-12)
        assert row.forecast_open == pytest.approx(row.last_close, rel=0.25)
