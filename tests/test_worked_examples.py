"""Tests that check jobs against hand-calculated results on small synthetic datasets."""

import math
from datetime import date

import pytest

from marketframe.plans import outliers, prices, reports, samples
from tests.builders import (
    INF,
    NAN,
    bar,
    day,
    timestamp_at,
    collect_sorted_rows,
    write_rows,
)

WEEKDAYS = [day_offset for day_offset in range(1200) if day_offset % 7 < 5]
CONSTANT_MACRO_ROWS = [
    (series_id, date(year, 1, 1), 100.0, date(year, 2, 1))
    for series_id in ("GDP", "UNRATE")
    for year in (2021, 2024)
]


@pytest.fixture
def run(spark, tmp_path):
    """Append each list of rows to its table as a new file, run the job and return sorted rows."""
    file_paths = []

    def run_job(job, **tables) -> list[tuple]:
        for table_name, rows in tables.items():
            file_paths.append(
                tmp_path / f"{table_name}.parquet" / f"{len(file_paths)}.parquet"
            )
            write_rows(file_paths[-1], table_name, rows)
        return collect_sorted_rows(job(spark, str(tmp_path)))

    return run_job


def make_finished_run(
    run_id: int, preset: str, run_day: int = 10, scale: float = 2.0
) -> tuple:
    """Build a finished run row for symbol A whose prices are ``10 + scale * scaled``."""
    return (run_id, "A", preset, day(run_day), 10.0, scale, None, None)


def make_alternating_bars(volumes: list[float], opens: dict[int, float]) -> list[tuple]:
    """Build weekday bars whose closes alternate between 8 and 9 to avoid indicator outliers.

    The open price is 8 unless overridden by index in ``opens``. An additional 600 bars with a
    null open are prepended to warm up the indicators.
    """
    rows = [(None, 1.0)] * 600 + [
        (opens.get(n, 8.0), volume) for n, volume in enumerate(volumes)
    ]
    return [
        ("A", day(WEEKDAYS[n]), open_price, *[8.0 + n % 2] * 4, volume, timestamp_at(0))
        for n, (open_price, volume) in enumerate(rows)
    ]


HISTORY = [
    *[
        bar("A", 0, NAN),
        bar("A", 1, 4.0),
        bar("A", 1, 4.0),
        bar("A", 5, -2.0),
        bar("A", 7, 99.0),
    ],
    *[
        bar("A", 7, 6.0, fetched=1),
        bar("FLAT", 0, 3.0),
        bar("FLAT", 1, 3.0),
        bar("VOID", 2, INF),
    ],
]


def test_series_extent_includes_weekends_and_skips_missing_closes(run):
    assert run(prices.series_extent, price_bars=HISTORY) == [
        ("A", 4, day(0), day(7), 1, -2, 6, 4),
        ("FLAT", 2, day(0), day(1), 0, 3, 3, 3),
        ("VOID", 1, day(2), day(2), 1, None, None, None),
    ]


def test_scaled_closes_ignore_superseded_bars(run):
    scaled_closes = [
        row[-1] for row in run(prices.minmax_scaled_close, price_bars=HISTORY)
    ]
    assert scaled_closes == [None, 0.75, 0, 1, None, None, None]


def test_target_is_next_open_and_last_bar_is_dropped(run):
    assert run(prices.next_open_targets, price_bars=HISTORY) == [
        ("A", day(0), None, 4),
        ("A", day(1), 4, -2),
        ("A", day(5), -2, 6),
        ("FLAT", day(0), 3, 3),
    ]


def test_iqr_bounds_are_inclusive_and_outlier_features_are_listed_in_order(run):
    # Volume has Q1 = 20 and Q3 = 30, so the IQR bounds are 5 and 45.
    bars = make_alternating_bars([5.0, 20.0, 25.0, 30.0, 46.0], opens={4: 9.0})
    result_rows = run(
        outliers.outlier_rows, price_bars=bars, macro_observations=CONSTANT_MACRO_ROWS
    )
    assert [row[2:] for row in result_rows] == [
        *[(True, "")] * 4,
        (False, "open_price,volume"),
    ]


def test_sample_attrition_is_reported_for_both_presets(run):
    bars = [
        *make_alternating_bars([1.0] * 40, opens={10: 9.0}),
        bar("A", 5, 8.0),
        bar("SUNDAY", 6, 1.0),
    ]
    assert run(
        samples.sample_attrition,
        price_bars=bars,
        macro_observations=CONSTANT_MACRO_ROWS,
    ) == [
        ("A", "auto", 641, 639, 39, 38, 30, 8, 9, 0),
        ("A", "seq", 641, 640, 40, 39, 31, 8, 10, 0),
        ("SUNDAY", "auto", 1, *[0] * 7),
        ("SUNDAY", "seq", 1, *[0] * 7),
    ]


def test_leak_free_samples_keep_test_outliers_and_lag_macro_releases_by_one_day(run):
    bars = make_alternating_bars([1.0] * 110, opens={3: 20.0, 109: 20.0})
    gdp_release = ("GDP", date(2024, 4, 1), 150.0, bars[600 + 107][1])
    sample_rows = run(
        samples.leak_free_training_samples,
        price_bars=bars,
        macro_observations=[*CONSTANT_MACRO_ROWS, gdp_release],
    )
    assert [row[2] for row in sample_rows] == ["train"] * (88 - 1 - 21) + ["test"]
    *_, lookback, label = sample_rows[-1]
    assert label == 12
    assert [(row[0], row[14]) for row in lookback] == [(0, 0)] * 20 + [(0, 0.5)]


def test_duplicate_predictions_alone_do_not_invalidate_run(run):
    valid_predictions = [(1, day(0), "train", 0.0, 0.0)] * 3 + [
        (1, day(1), "test", 0.0, 0.0)
    ]
    invalid_predictions = [
        (2, day(0), "test", None, 0.0),
        (2, day(1), "train", 0.0, NAN),
    ]
    assert run(
        reports.validate_predictions,
        model_runs=[make_finished_run(run_id, "seq") for run_id in (1, 2, 3)],
        run_predictions=[
            *valid_predictions,
            *invalid_predictions,
            (4, day(0), "train", 0.0, 0.0),
        ],
    ) == [
        (1, True, 2, 2, 0, 0, 0, True),
        (2, True, 2, 0, 1, 1, 1, False),
        (3, True, 0, 0, 0, 0, 0, False),
        (4, False, 1, 0, 0, 0, 0, False),
    ]


def test_automl_predictions_align_with_next_bar(run):
    predictions = [(1, day(1), "train", -3.0, 0.0), (1, day(2), "test", 0.0, 0.0)]
    predictions += [(2, day(1), "train", -5.99, 1.0), (2, day(7), "test", 0.0, NAN)]
    runs = [make_finished_run(1, "seq"), make_finished_run(2, "auto")]
    tables = {"model_runs": runs, "run_predictions": predictions, "price_bars": HISTORY}
    assert run(reports.align_predictions_with_bars, **tables) == [
        (1, day(1), "A", "train", day(1), 4, 4, 10, False),
        (2, day(1), "A", "train", day(5), -2, pytest.approx(-1.98), 12, True),
        (2, day(7), "A", "test", None, None, 10, None, None),
    ]


def test_forecast_is_evaluated_only_against_bar_on_forecast_date(run):
    predictions = [
        (run_id, day(-2), "test", 0.0, scaled)
        for run_id, scaled in ((1, -2.5), (2, 0.5), (3, 9.0))
    ]
    assert run(
        reports.forecast_error_by_horizon,
        model_runs=[
            make_finished_run(1, "auto", 0),
            make_finished_run(2, "auto", 0),
            make_finished_run(3, "seq", 0),
        ],
        run_predictions=[*predictions, (1, day(-1), "test", 0.0, 0.0)],
        price_bars=HISTORY,
    ) == [("A", 1, 2, 2, 5, 4), ("A", 2, 1, 0, None, None)]


def test_forecast_skill_baseline_is_last_known_close_before_each_test_day(run):
    bars = [
        bar("A", 0, 10.0),
        bar("A", 1, 99.0),
        bar("A", 1, NAN, fetched=1),
        bar("A", 5, 14.0),
    ]
    predictions = [
        (1, day(0), "test", 0.0, 0.0),
        *[(1, day(1), "test", 1.0, 0.5)] * 2,
        (1, day(2), "test", -1.0, 0.0),
        (1, day(3), "train", 9.0, 9.0),
        (1, day(4), "test", 1.0, INF),
        (1, day(5), "test", 0.0, 0.0),
        (1, day(9), "test", 0.0, 0.5),
        (2, day(1), "test", 0.0, 1.0),
        (4, day(1), "test", 1.0, 1.0),
    ]
    runs = [
        make_finished_run(1, "seq"),
        make_finished_run(2, "auto"),
        make_finished_run(3, "seq"),
    ]
    tables = {"price_bars": bars, "model_runs": runs, "run_predictions": predictions}
    # Run 1: labels 12, 8, 10, 10; predictions 11, 10, 10, 11; baseline closes 10, 10, 10, 14.
    assert run(reports.run_forecast_skill, **tables) == [
        pytest.approx(
            (1, "A", "seq", 4, math.sqrt(6 / 4), math.sqrt(24 / 4), 0.5, 3, 2 / 3)
        ),
        (2, "A", "auto", 1, 2.0, 0.0, None, 0, None),
        (3, "A", "seq", 0, None, None, None, 0, None),
    ]
