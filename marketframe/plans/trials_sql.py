"""DuckDB SQL reference queries for the hyperparameter search and training log jobs."""

from marketframe.plans.results_sql import extract_json_field
from marketframe.plans.shared_sql import nullify_non_finite_sql

_HYPERPARAM_COLUMNS = "units, batch_size, epochs, dropout_rate, optimizer"


def _latest_attempts_cte(condition: str) -> str:
    return f"""
attempts AS (
    FROM (SELECT * REPLACE (lower(optimizer) AS optimizer) FROM tuning_trials)
    WHERE fold BETWEEN 0 AND 9 AND {condition}
    QUALIFY trial_id = max(trial_id) OVER (PARTITION BY execution_id, {_HYPERPARAM_COLUMNS}, fold)
)"""


LEADERBOARD = f"""
WITH {_latest_attempts_cte("true")},
means AS (
    SELECT execution_id, {_HYPERPARAM_COLUMNS}, list_avg(list(score ORDER BY score)) AS mean_score
    FROM attempts WHERE isfinite(score) GROUP BY ALL HAVING count(*) = 10
)
SELECT execution_id,
    (row_number() OVER (PARTITION BY execution_id ORDER BY mean_score DESC, {_HYPERPARAM_COLUMNS}))::INTEGER
        AS setting_rank,
    {_HYPERPARAM_COLUMNS}, mean_score
FROM means
"""

BEST_HYPERPARAMS = f"""
WITH parsed AS (
    SELECT execution_id, {extract_json_field("doc", "units", "INTEGER")},
        {extract_json_field("doc", "batch_size", "INTEGER")}, {extract_json_field("doc", "epochs", "INTEGER")},
        {extract_json_field("doc", "dropout_rate", "DOUBLE")}, {extract_json_field("doc", "optimizer", "VARCHAR")}
    FROM (SELECT execution_id, try_cast(model_parameters AS JSON) AS doc FROM model_runs)
),
choices AS (
    SELECT *, 'stored' AS origin, 1 AS preference FROM parsed WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT execution_id, {_HYPERPARAM_COLUMNS}, 'searched', 2 FROM ({LEADERBOARD}) WHERE setting_rank = 1
)
SELECT execution_id, coalesce(origin, 'none') AS origin, units, batch_size, epochs, dropout_rate,
    lower(optimizer) AS optimizer
FROM model_runs LEFT JOIN choices USING (execution_id) WHERE preset = 'seq'
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY preference) = 1
"""

PENDING_FITS = f"""
WITH {_latest_attempts_cte("tuner = 'grid'")},
required AS (
    SELECT execution_id, (i // 10)::INTEGER AS candidate_id, (i % 10)::INTEGER AS fold,
        [50, 100, 150, 200][candidate_id // 72 + 1] AS units,
        [16, 32, 64, 128][candidate_id // 18 % 4 + 1] AS batch_size,
        [50, 100, 150][candidate_id // 6 % 3 + 1] AS epochs,
        candidate_id % 6 / 10 AS dropout_rate, 'adam' AS optimizer
    FROM (
        SELECT execution_id, unnest(range(2880)) AS i
        FROM (SELECT DISTINCT execution_id FROM tuning_trials WHERE tuner = 'grid')
    )
)
SELECT required.* EXCLUDE optimizer, if(trial_id IS NULL, 'not_run', 'failed') AS fit_state
FROM required LEFT JOIN attempts USING (execution_id, fold, {_HYPERPARAM_COLUMNS})
WHERE isfinite(score) IS NOT TRUE
"""

EARLY_STOPPING = f"""
WITH losses AS (
    SELECT DISTINCT execution_id, epoch, {nullify_non_finite_sql("loss", "val_loss")} FROM epoch_losses
),
judged AS (
    SELECT *, (val_loss < coalesce(min(val_loss) OVER earlier, 'inf'::DOUBLE)) IS TRUE AS improved,
        least(val_loss, min(val_loss) OVER earlier) AS best_val_loss
    FROM losses
    WINDOW earlier AS (
        PARTITION BY execution_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
stalls AS (
    SELECT *, NOT improved
        AND NOT lag(improved, 1, true) OVER (PARTITION BY execution_id ORDER BY epoch) AS stopped
    FROM judged
)
SELECT * FROM stalls
QUALIFY epoch <= coalesce(min(epoch) FILTER (stopped) OVER (PARTITION BY execution_id), epoch)
"""
