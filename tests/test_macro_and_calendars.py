"""Tests for macro data alignment, holiday calendars and gap detection."""

from datetime import UTC, date, datetime

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar

from marketframe.functions.dates import utc_date
from marketframe.operators import calendars
from marketframe.operators.macro import (
    asof_macro,
    pct_change,
    published_macro,
    resample_daily,
)
from marketframe.sources.landed import SCHEMAS
from tests.builders import (
    CLOSES_SCHEMA,
    NAN,
    collect_by_date,
    make_close_rows,
    day,
    collect_sorted_rows,
)

GDP = {"gdp": "GDP"}


@pytest.fixture
def releases(frame):
    """Build GDP releases from (period, value, release date) tuples, with dates as day offsets."""

    def make_releases(*rows):
        dated_rows = [
            ("GDP", day(period), value, day(published))
            for period, value, published in rows
        ]
        return frame(SCHEMAS["macro_observations"], dated_rows)

    return make_releases


@pytest.fixture
def bars_on(frame):
    return lambda *offsets: frame(
        "symbol string, bar_date date", [("A", day(n)) for n in offsets]
    )


def test_resample_daily_propagates_null_observations(releases):
    daily = resample_daily(releases((0, 1.0, 9), (2, None, 9), (4, 3.0, 9)))
    expected = [
        (day(offset), value) for offset, value in enumerate([1, 1, None, None, 3])
    ]
    assert collect_sorted_rows(daily, "calendar_date", "obs_value") == expected


def test_pct_change_forward_fills_nulls_first(frame):
    prices = frame(
        CLOSES_SCHEMA, make_close_rows([None, 100.0, 100.0, 110.0, None, None])
    )
    changes = collect_by_date(pct_change(prices, ["close_price"]), "close_price_change")
    assert changes == [None, None, 0, pytest.approx(0.1), 0, 0]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [None, 1, 1, 1]),
        ({"extend": True}, [None, 1, 2, 2]),
        ({"release_lag_days": 1}, [None, 1, 2, 2]),
        ({"extend": True, "release_lag_days": 2}, [None, None, 1, 2]),
    ],
)
def test_asof_macro_requires_extend_for_unmatched_last_observation(
    releases, bars_on, options, expected
):
    result = asof_macro(
        bars_on(0, 2, 6, 99), releases((1, 1.0, 9), (5, 2.0, 9)), GDP, **options
    )
    assert collect_by_date(result, "gdp") == expected


def test_published_macro_uses_only_releases_before_bar_date(releases, bars_on):
    history = releases(
        (0, 1.0, 10), (0, 1.5, 12), (5, 2.0, 14), (0, 9.0, 16), (8, NAN, 16)
    )
    result = published_macro(bars_on(10, 11, 13, 15, 17, 99), history, GDP)
    assert collect_by_date(result, "gdp") == [None, 1, 1.5, 2, 2, 2]


def test_published_macro_preserves_bars_when_releases_are_empty(releases, bars_on):
    assert collect_by_date(published_macro(bars_on(1, 2), releases(), GDP), "gdp") == [
        None,
        None,
    ]


def test_holidays_match_pandas_calendar(frame):
    start, end = date(1980, 1, 1), date(2049, 12, 31)
    holidays = calendars.us_federal_holidays(frame("bar_date date", [(start,), (end,)]))
    expected = USFederalHolidayCalendar().holidays(start, end)
    assert collect_sorted_rows(holidays, "holiday_date") == [
        (ts.date(),) for ts in expected
    ]


def test_empty_input_returns_no_holidays(bars_on):
    assert calendars.us_federal_holidays(bars_on()).isEmpty()


def test_duplicate_custom_holidays_do_not_duplicate_bars(frame, bars_on):
    holidays = frame("holiday_date date", [(day(1),), (day(1),), (day(50),)])
    assert collect_by_date(
        calendars.flag_holidays(bars_on(0, 1, 14), holidays), "is_holiday"
    ) == [0, 1, 0]


def test_gap_detection_ignores_weekends_and_holidays(frame):
    friday = 11
    saturday = 12
    holiday = 14
    wednesday = 16
    close_by_day = {
        friday - 1: 1.0,
        saturday: 1.0,
        holiday: 1.0,
        wednesday: 1.0,
        wednesday + 1: None,
    }
    bars = frame(
        CLOSES_SCHEMA,
        [("A", day(offset), close) for offset, close in close_by_day.items()],
    )
    expected = [("A", day(friday), day(15), 2), ("A", day(17), day(17), 1)]
    assert collect_sorted_rows(calendars.find_business_day_gaps(bars)) == expected


def test_utc_date_ignores_session_time_zone(frame, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        datetime(2024, 7, 1, 23, 59, tzinfo=UTC),
    ]
    dates = frame("at timestamp", zip(timestamps)).select(utc_date("at"))
    assert collect_sorted_rows(dates) == [(ts.date(),) for ts in timestamps]
