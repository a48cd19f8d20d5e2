"""Column expressions for calendar fields and US federal holidays, with no calendar table join."""

from calendar import FRIDAY, MONDAY, SATURDAY, THURSDAY
from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    expr,
    lit,
    pmod,
    try_element_at,
    unix_micros,
    when,
    year,
)

from marketframe.functions.numeric import integer_divide

# Federal holidays on a fixed date: name -> (month, day).
FIXED_HOLIDAYS = {
    "new_year": (1, 1),
    "juneteenth": (6, 19),
    "independence": (7, 4),
    "veterans": (11, 11),
    "christmas": (12, 25),
}

# Floating federal holidays: name -> (month, weekday, earliest day of the month).
# For example, the third Monday of a month is the first Monday on or after the 15th.
FLOATING_HOLIDAYS = {
    "civil_rights": (1, MONDAY, 15),
    "presidents": (2, MONDAY, 15),
    "memorial": (5, MONDAY, 25),
    "labor": (9, MONDAY, 1),
    "columbus": (10, MONDAY, 8),
    "thanksgiving": (11, THURSDAY, 22),
}

# The first year in which each of the newer holidays was observed.
FIRST_OBSERVED_YEAR = {"civil_rights": 1986, "juneteenth": 2021}

MICROS_PER_DAY = 86_400_000_000


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(date_col)


def month_of_year(date_col: Column | str) -> Column:
    """Return the month, from 1 (January) to 12 (December)."""
    return F.month(date_col)


def is_weekday(date_col: Column | str) -> Column:
    """Return whether the date falls on Monday through Friday."""
    return day_of_week(date_col) < int(SATURDAY)


def holiday_name(date_col: Column | str) -> Column:
    """Return the name of the federal holiday observed on the date, or null if there is none."""
    entries = ", ".join(
        f"{1000 * observed_date.month + 10 * observed_date.day + weekday}, "
        f"named_struct('name', '{name}', 'since', {FIRST_OBSERVED_YEAR.get(name, 0)})"
        for name, observed_date, weekday in _iter_holiday_observances()
    )
    lookup_key = (
        1000 * F.month(date_col) + 10 * dayofmonth(date_col) + day_of_week(date_col)
    )
    holiday = try_element_at(expr(f"map({entries})"), lookup_key)
    return when(year(date_col) >= holiday["since"], holiday["name"])


def is_business_day(date_col: Column | str) -> Column:
    """Return whether the date is a weekday and not an observed federal holiday."""
    return is_weekday(date_col) & holiday_name(date_col).isNull()


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(
        integer_divide(midnight_micros, MICROS_PER_DAY).cast("int")
    )


def _iter_holiday_observances() -> Iterator[tuple[str, date, int]]:
    """Yield (name, date, weekday) for every possible holiday observance. The year is a placeholder.

    A fixed holiday is observed on Friday if it falls on Saturday, and on Monday if on Sunday.
    """
    for name, (month, day) in FIXED_HOLIDAYS.items():
        holiday_date = date(2001, month, day)
        yield from ((name, holiday_date, weekday) for weekday in range(SATURDAY))
        yield name, holiday_date - timedelta(days=1), FRIDAY
        yield name, holiday_date + timedelta(days=1), MONDAY
    for name, (month, weekday, min_day) in FLOATING_HOLIDAYS.items():
        yield from (
            (name, date(2001, month, min_day + offset), weekday) for offset in range(7)
        )
