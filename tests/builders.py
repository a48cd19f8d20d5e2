"""Builders for small test datasets. All symbols, prices and economic figures are synthetic."""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.sources.landed import SCHEMAS

NAN, INF = math.nan, math.inf
CLOSES_SCHEMA = "symbol string, bar_date date, close_price double"


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 3 January 2022."""
    return date(2022, 1, 3) + timedelta(days=offset)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on 1 July 2024."""
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_close_rows(closes, symbol: str = "A") -> list[tuple]:
    """Build ``CLOSES_SCHEMA`` rows on consecutive days."""
    return [(symbol, day(offset), close) for offset, close in enumerate(closes)]


def bar(symbol: str, day_offset: int, close: float | None, fetched: float = 0) -> tuple:
    """Build a ``price_bars`` row with every price set to ``close``."""
    return (symbol, day(day_offset), *[close] * 5, 100.0, timestamp_at(fetched))


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    table = (result.select(*columns) if columns else result).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_date(result: DataFrame, column: str) -> list:
    """Collect one column of a single symbol's rows in date order."""
    return [value for _, value in collect_sorted_rows(result, "bar_date", column)]


def write_rows(path: Path, table: str, rows) -> None:
    """Write tuples as one Parquet file with a landed table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_market_data(folder: Path) -> str:
    """Write daily and intraday bars, macro series and one old snapshot."""
    rng = np.random.default_rng(7)
    snapshot = [(2**40, "OLD", day(0), *[1.0] * 6)]
    rows_by_table = {
        "price_bars": _make_daily_bars(rng),
        "intraday_bars": _make_intraday_bars(rng),
        "macro_observations": _make_releases(),
        "price_snapshots": snapshot,
    }
    for table, rows in rows_by_table.items():
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        write_rows(folder / f"{table}.parquet", table, shuffled)
    return str(folder)


def _make_daily_bars(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for symbol, base_price, num_days in (
        ("WAVE", 100, 620),
        ("^IDX=F", 4000, 540),
        ("O'Ñ.B", 3, 460),
    ):
        closes = base_price * (
            1 + 0.1 * np.sin(np.arange(num_days) / 9) + rng.normal(0, 0.002, num_days)
        )
        for offset, close in enumerate(closes):
            prices = close * np.array([1 + rng.normal(0, 0.001), 1.01, 0.99, 1, 0.9])
            rows.append(
                (
                    symbol,
                    day(offset),
                    *prices,
                    float(rng.integers(500, 900)),
                    timestamp_at(-9),
                )
            )
    rows += rows[::50]
    rows += [bar("WAVE", 100, None), bar("WAVE", 200, NAN), bar("WAVE", 300, INF)]
    rows += [bar("WAVE", 400, -5.0, fetched=-9000), bar("^IDX=F", 535, 400_000.0)]
    rows += [bar("FLAT", offset, 0.1) for offset in range(60)]
    rows += [bar("BRIEF", offset, 10.0 + offset % 3) for offset in range(36)]
    rows += [bar("ZERO", offset, float(offset % 9)) for offset in range(45)]
    return [*rows, bar("ONCE", 0, 1.0), bar("SUNDAY", 6, 1.0), bar("VOID", 0, None)]


def _make_intraday_bars(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for symbol, num_bars in (("BUSY", 5000), ("QUIET", 45)):
        times = np.sort(rng.uniform(0, 240, num_bars))
        closes = 50 + rng.normal(0, 0.1, num_bars).cumsum()
        for hours, close in zip(times, closes):
            values = [
                close - 0.01,
                close + 0.05,
                close - 0.05,
                close,
                float(rng.integers(0, 99)),
            ]
            rows.append(
                (symbol, timestamp_at(hours), *values, timestamp_at(hours + 0.01))
            )
    for index, (symbol, bar_time, *_) in enumerate(rows[::97]):
        rows.append(
            (symbol, bar_time, *[(None, NAN, 500.0)[index % 3]] * 5, timestamp_at(300))
        )
    return [*rows, *rows[::40], ("VOID", timestamp_at(1), *[None] * 5, timestamp_at(2))]


def _make_releases() -> list[tuple]:
    rows = []
    for month in range(24):
        obs_date = date(2021 + (month + 6) // 12, (month + 6) % 12 + 1, 1)
        rate = NAN if month == 12 else 4 + month % 5 / 10
        rows.append(("UNRATE", obs_date, rate, obs_date + timedelta(35)))
        if month % 3 == 0:
            rows.append(("GDP", obs_date, 200.0 + month, obs_date + timedelta(115)))
            rows.append(("GDP", obs_date, 200.5 + month, obs_date + timedelta(230)))
    return [*rows, rows[0], ("OTHER", day(0), None, day(1))]
