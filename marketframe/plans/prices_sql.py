"""DuckDB reference queries for the price jobs."""

from marketframe.plans.shared_sql import BARS, VALUE_LIST, VALUE_COLUMNS, format_each

PRICE_RANGE = f"""
WITH {BARS}
SELECT symbol, bar_date, {VALUE_LIST} FROM bars
WHERE bar_date >= DATE '2020-01-01' AND bar_date < DATE '2023-06-23'
"""

PRICE_HISTORY = f"WITH {BARS} SELECT * FROM bars"

_LINES = r"""
split_files AS (
    SELECT file_id, ticker, fetched_at,
        string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS parts
    FROM price_files
),
numbered AS (
    SELECT file_id, ticker, fetched_at, generate_subscripts(parts, 1)::INTEGER AS line_no,
        regexp_replace(unnest(parts), '\r$', '') AS line_text
    FROM split_files
),
lines AS (
    SELECT *, string_split(line_text, ',') AS fields,
        CASE
            WHEN len(fields) <> 7 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') OR fields[1] < '0001'
                OR try_cast(fields[1] AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT list_bool_and([regexp_full_match(field, '|null|NaN|-?\d+(\.\d+)?')
                FOR field IN fields[2:]]) THEN 'bad_number'
        END AS reason
    FROM numbered
    WHERE line_text <> '' AND NOT starts_with(line_text, 'Date,')
)"""

_FIELD_VALUES = ", ".join(
    f"try_cast(nullif(fields[{index}], 'NaN') AS DOUBLE) AS {name}"
    for index, name in enumerate(VALUE_COLUMNS, start=2)
)

FILE_BARS = f"""
WITH {_LINES}
SELECT translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS symbol,
    try_cast(fields[1] AS DATE) AS bar_date, {_FIELD_VALUES}, file_id
FROM lines WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
"""

FILE_REJECTS = f"""
WITH {_LINES}
SELECT file_id, line_no, reason, line_text FROM lines WHERE reason IS NOT NULL
"""

SERIES_EXTENT = f"""
WITH {BARS}
SELECT symbol, count(*) AS n_bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
    count(*) FILTER ({format_each("{x} IS NULL", VALUE_COLUMNS, " OR ")}) AS incomplete_bars,
    min(close_price) AS min_close, max(close_price) AS max_close,
    first(close_price ORDER BY bar_date) FILTER (close_price IS NOT NULL) AS first_close
FROM bars GROUP BY symbol
"""

MINMAX_SCALED_CLOSE = f"""
WITH {BARS}
SELECT symbol, bar_date, close_price,
    (close_price - min(close_price) OVER w)
        / nullif(max(close_price) OVER w - min(close_price) OVER w, 0) AS scaled_close
FROM bars WINDOW w AS (PARTITION BY symbol)
"""

NEXT_OPEN_TARGETS = f"""
WITH {BARS}
SELECT symbol, bar_date, open_price,
    lead(open_price) OVER (PARTITION BY symbol ORDER BY bar_date) AS target
FROM bars QUALIFY bar_date < max(bar_date) OVER (PARTITION BY symbol)
"""
