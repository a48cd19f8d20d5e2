"""Best hyperparameters of each logged search, saved as JSON so trials are ranked only once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower

from marketframe.functions.json import parse_document, typed_members
from marketframe.operators.trials import (
    HYPERPARAM_COLUMNS,
    HYPERPARAM_TYPES,
    select_best_hyperparams,
)
from marketframe.sources.store import Store, Table

BEST_HYPERPARAMS = Table(
    "seq/best_settings",
    f"execution_id bigint, {', '.join(map(' '.join, HYPERPARAM_TYPES.items()))}",
    ("execution_id",),
    file_format="json",
)


def resolve_hyperparams(store: Store, runs: DataFrame, trials: DataFrame) -> DataFrame:
    """Return each run's hyperparameters and their ``origin``.

    The origin is 'stored' if the run's ``model_parameters`` contain a complete set, 'searched' if
    they come from its best trial (in which case they are saved), and 'none' otherwise.
    """
    run_ids = runs.select("execution_id")
    parsed = runs.withColumn(
        "_parameters", parse_document("model_parameters", HYPERPARAM_TYPES)
    )
    stored_params = parsed.withColumns(typed_members("_parameters", HYPERPARAM_TYPES))
    stored_params = stored_params.select("execution_id", *HYPERPARAM_COLUMNS).dropna()
    stored_params = stored_params.withColumn("optimizer", lower("optimizer"))
    with store.transaction():
        store.create(BEST_HYPERPARAMS)
        existing_params = stored_params.unionByName(store.read(BEST_HYPERPARAMS))
        unresolved_ids = run_ids.join(existing_params, "execution_id", "left_anti")
        trials_to_rank = trials.join(unresolved_ids, "execution_id", "left_semi")
        store.append(BEST_HYPERPARAMS, select_best_hyperparams(trials_to_rank))
    tuned_params = store.read(BEST_HYPERPARAMS).join(
        stored_params, "execution_id", "left_anti"
    )
    hyperparams = stored_params.withColumn("origin", lit("stored")).unionByName(
        tuned_params.withColumn("origin", lit("searched"))
    )
    resolved = run_ids.join(hyperparams, "execution_id", "left").fillna(
        {"origin": "none"}
    )
    return resolved.select("execution_id", "origin", *HYPERPARAM_COLUMNS)
