"""DuckDB SQL reference queries for the snapshot jobs."""

from marketframe.plans.features_sql import AUTOML_FEATURES
from marketframe.plans.shared_sql import (
    VALUE_LIST,
    VALUE_COLUMNS,
    format_each,
    nullify_non_finite_sql,
)

_NEXT_ID = "(SELECT coalesce(max(execution_id), 0) + 1 FROM price_snapshots)"

ALL_SNAPSHOTS = f"""
SELECT execution_id, symbol, bar_date, {VALUE_LIST} FROM price_snapshots
UNION ALL
SELECT {_NEXT_ID}, symbol, bar_date, {VALUE_LIST} FROM ({AUTOML_FEATURES})
"""

PURGE_REPORT = f"""
SELECT execution_id, finished, count(*) FILTER (finished) AS rows_kept,
    count(*) FILTER (NOT finished) AS rows_removed, {_NEXT_ID} AS next_execution_id
FROM (
    SELECT execution_id, execution_id IN (SELECT execution_id FROM model_runs) AS finished
    FROM price_snapshots
)
GROUP BY execution_id, finished
"""

SNAPSHOT_REVISIONS = f"""
WITH snapshots AS (SELECT execution_id, symbol, bar_date, {nullify_non_finite_sql(*VALUE_COLUMNS)} FROM price_snapshots),
pairs AS (
    SELECT *, lag(execution_id) OVER (PARTITION BY symbol ORDER BY execution_id) AS previous_id
    FROM (SELECT DISTINCT symbol, execution_id FROM snapshots) QUALIFY previous_id IS NOT NULL
),
later AS (SELECT *, true AS present FROM pairs JOIN snapshots USING (symbol, execution_id)),
earlier AS (
    SELECT pairs.*, bar_date, {VALUE_LIST}, true AS present
    FROM pairs JOIN snapshots s ON s.symbol = pairs.symbol AND s.execution_id = previous_id
),
compared AS (
    SELECT symbol, execution_id, previous_id,
        CASE WHEN earlier.present IS NULL THEN 'added' WHEN later.present IS NULL THEN 'removed'
            WHEN {format_each("(later.{x} IS DISTINCT FROM earlier.{x})", VALUE_COLUMNS, " OR ")} THEN 'changed'
            ELSE 'same' END AS verdict
    FROM later FULL JOIN earlier USING (symbol, execution_id, previous_id, bar_date)
)
SELECT symbol, execution_id, previous_id,
    count(*) FILTER (verdict = 'added') AS dates_added,
    count(*) FILTER (verdict = 'removed') AS dates_removed,
    count(*) FILTER (verdict = 'changed') AS dates_changed,
    count(*) FILTER (verdict = 'same') AS dates_same
FROM compared GROUP BY ALL
"""
