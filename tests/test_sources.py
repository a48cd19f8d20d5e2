"""Tests for reading landed tables and CSV files."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from marketframe.sources.landed import SCHEMAS, SchemaMismatchError, read_table
from marketframe.sources.market import get_latest_bars, scan_macro, scan_prices
from marketframe.sources.price_files import (
    parse_lines,
    get_rejected_lines,
    lines_to_bars,
)
from tests.builders import (
    INF,
    NAN,
    bar,
    collect_by_date,
    day,
    timestamp_at,
    collect_sorted_rows,
)


def test_deduplication_keeps_latest_download_including_nulls(frame):
    downloads = [bar("A", day_offset, 1.0) for day_offset in range(4)]
    downloads += [
        bar("A", n, close, fetched=1) for n, close in enumerate([2.0, None, NAN, -INF])
    ]
    bars_df = get_latest_bars(frame(SCHEMAS["price_bars"], downloads * 2))
    assert collect_by_date(bars_df, "close_price") == [2, None, None, None]


def test_end_date_is_exclusive_for_prices_and_inclusive_for_macro(spark, market):
    bars_df = scan_prices(spark, market, ["FLAT", "flat"], day(3), day(5))
    assert collect_sorted_rows(bars_df, "symbol", "bar_date") == [
        ("FLAT", day(3)),
        ("FLAT", day(4)),
    ]
    assert scan_prices(spark, market, start=day(5), end=day(5)).isEmpty()
    observations_df = scan_macro(
        spark, market, ["GDP"], date(2022, 1, 1), date(2022, 4, 1)
    )
    assert collect_sorted_rows(observations_df, "obs_value") == [(206.5,), (209.5,)]


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    table = pa.table({"symbol": ["A"], "forecast": ["1.5"]})
    pq.write_table(table, tmp_path / "stored_forecasts.parquet")
    with pytest.raises(
        SchemaMismatchError, match="forecast_date .* missing; forecast .* string"
    ):
        read_table(spark, str(tmp_path), "stored_forecasts")


def test_reads_csv_table_when_header_matches_schema(spark, tmp_path):
    csv_path = tmp_path / "macro_observations.csv"
    csv_path.write_text(
        "series_id,obs_date,obs_value,released_on\nGDP,2022-01-03,NaN,2022-01-04\n"
    )
    assert collect_sorted_rows(scan_macro(spark, str(tmp_path))) == [
        ("GDP", day(0), None, day(1))
    ]
    csv_path.write_text(
        "series_id,released_on,obs_value,obs_date\nGDP,2022-01-04,1.0,2022-01-03\n"
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        scan_macro(spark, str(tmp_path)).collect()
    with pytest.raises(FileNotFoundError):
        scan_prices(spark, str(tmp_path))


# Synthetic, deliberately malformed lines mapped to their expected rejection reasons.
BAD_LINES = {
    "<html>Not found</html>": "field_count",
    "2024-01-02;1;1;1;1;1;1": "field_count",
    "2024-01-02,1,1,1,1,1,1,": "field_count",
    " ": "field_count",
    "2023-02-29,1,1,1,1,1,x": "bad_date",
    "2024-1-02,1,1,1,1,1,1": "bad_date",
    "0000-01-02,1,1,1,1,1,1": "bad_date",
    "date,Open,High,Low,Close,Adj Close,Volume": "bad_date",
    "2024-01-02,1,1,1,1,1,1e3": "bad_number",
    "2024-01-02,1,1,1,1,1, 1": "bad_number",
    "2024-01-02,1.,1,1,1,1,1": "bad_number",
    "2024-01-02,nan,1,1,1,1,1": "bad_number",
    "2024-01-02,1,1,1,1,1,\N{ARABIC-INDIC DIGIT ONE}": "bad_number",
    "2024-01-02,1,1,1,1,1,1\r": "bad_number",
}
HEADER = "\N{ZERO WIDTH NO-BREAK SPACE}Date,Open,High,Low,Close,Adj Close,Volume"


def test_rejects_malformed_lines_and_keeps_valid_lines_from_same_file(
    frame, monkeypatch
):
    monkeypatch.setattr("marketframe.sources.price_files.PIECE_LINES", 4)
    body = "\r\n".join([HEADER, "", *BAD_LINES, "2024-02-29,-1.50,,null,NaN,007,0", ""])
    file_rows = [(1, " brk.ß ", timestamp_at(0), body)]
    file_rows += [(2, "X", timestamp_at(0), None), (3, "X", timestamp_at(0), "")]
    lines_df = parse_lines(frame(SCHEMAS["price_files"], file_rows))
    expected = [
        (1, n, reason, text)
        for n, (text, reason) in enumerate(BAD_LINES.items(), start=3)
    ]
    assert collect_sorted_rows(get_rejected_lines(lines_df)) == expected
    [valid_bar] = collect_sorted_rows(lines_to_bars(lines_df))
    assert valid_bar[:8] == ("BRK.ß", date(2024, 2, 29), -1.5, None, None, None, 7, 0)
