"""Jobs that build and refresh the feature tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    when,
)

from marketframe.presets import AUTOML, MACRO_CHANGES, SEQUENCE
from marketframe.runs.inputs import MarketData
from marketframe.sources.landed import read_table
from marketframe.sources.market import BAR_KEY, scan_releases
from marketframe.sources.store import Store
from marketframe.tables.features import refresh_features
from marketframe.workspace import new_folder, stage_lookup, write_table


def sequence_feature_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the complete weekday bars with macro, calendar and indicator features."""
    features = MarketData(data_dir).features(spark, SEQUENCE)
    return write_table(features, store_dir or new_folder(spark, "features"))


def automl_feature_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the sequence features with the next bar's open as ``target``."""
    features = MarketData(data_dir).features(spark, AUTOML)
    return write_table(features, store_dir or new_folder(spark, "features"))


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    built_at: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Store the features as of ``built_at``, refresh them with later downloads, and return them.

    ``is_new`` marks the rows inserted by the refresh.
    """
    store = Store(spark, store_dir)
    releases = scan_releases(spark, data_dir)
    raw_bars = read_table(spark, data_dir, "price_bars")
    in_initial_load = col("fetched_at") < built_at
    initial_df = refresh_features(store, raw_bars.filter(in_initial_load), releases)
    refreshed_df = refresh_features(store, raw_bars.filter(~in_initial_load), releases)
    # To avoid shuffling wide rows, compare only keys and join a small lookup of backfilled dates.
    bar_date = col("bar_date")
    max_initial_date = F.max("old_date")
    keys_df = initial_df.select("symbol", bar_date.alias("old_date"))
    keys_df = keys_df.unionByName(
        refreshed_df.select(*BAR_KEY), allowMissingColumns=True
    )
    new_dates = array_except(collect_list(bar_date), collect_list("old_date"))
    lookup_df = keys_df.groupBy("symbol").agg(
        max_initial_date.alias("last_old"), new_dates.alias("late")
    )
    lookup_df = lookup_df.withColumn(
        "late", F.filter("late", lambda new_date: new_date < col("last_old"))
    )
    is_existing = (bar_date <= col("last_old")) & ~array_contains("late", bar_date)
    joined_df = refreshed_df.join(stage_lookup(lookup_df), "symbol", "left")
    return joined_df.select(
        *refreshed_df.columns, (~is_existing.eqNullSafe(True)).alias("is_new")
    )


def macro_revision_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    built_on: date = date(2024, 5, 1),
) -> DataFrame:
    """Store the features using releases before ``built_on``, then refresh them with the rest.

    ``row_state`` marks each row as 'inserted', 'updated' or 'unchanged' by the refresh.
    """
    store = Store(spark, store_dir)
    releases = scan_releases(spark, data_dir)
    raw_bars = read_table(spark, data_dir, "price_bars")
    in_initial_load = col("released_on") < built_on
    initial_df = refresh_features(store, raw_bars, releases.filter(in_initial_load))
    refreshed_df = refresh_features(
        store, raw_bars.limit(0), releases.filter(~in_initial_load)
    )
    macro_values = struct(*MACRO_CHANGES)
    previous_values = col("before")
    previous_df = initial_df.select(*BAR_KEY, macro_values.alias("before"))
    # To avoid shuffling wide rows, compare only macro columns and join a lookup of changed dates.
    bar_date = col("bar_date")
    state_conditions = {
        "inserted": previous_values.isNull(),
        "updated": previous_values != macro_values,
    }
    changed_df = refreshed_df.join(previous_df, list(BAR_KEY), "left").filter(
        ~macro_values.eqNullSafe(previous_values)
    )
    date_aggs = [
        collect_list(when(condition, bar_date)).alias(name)
        for name, condition in state_conditions.items()
    ]
    joined_df = refreshed_df.join(
        stage_lookup(changed_df.groupBy("symbol").agg(*date_aggs)), "symbol", "left"
    )
    state_exprs = [
        when(array_contains(name, bar_date), name) for name in state_conditions
    ]
    row_state = coalesce(*state_exprs, lit("unchanged"))
    return joined_df.select(*refreshed_df.columns, row_state.alias("row_state"))
