"""Stored feature tables, built in full or incrementally from price downloads and macro releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_list, struct

from marketframe.operators.features import (
    CALENDAR_COLUMNS,
    get_derived_columns,
    build_feature_table,
    with_macro_changes,
)
from marketframe.operators.macro import MODEL_SERIES
from marketframe.operators.series import DAILY
from marketframe.presets import MACRO_CHANGES, SEQUENCE, Preset
from marketframe.sources.landed import BAR_VALUES, SCHEMAS, double_columns_ddl
from marketframe.sources.market import BAR_KEY
from marketframe.sources.store import BY_QUARTER, Store, Table, filter_by_scope
from marketframe.tables.prices import PRICE_HISTORY, merge_downloads, stored_bars
from marketframe.workspace import stage, stage_lookup, temporary_stages


def get_features_table(preset: Preset) -> Table:
    """Return the feature table definition for a preset."""
    columns = [
        "symbol string, bar_date date",
        double_columns_ddl(*BAR_VALUES),
        *[f"{name} int" for name in CALENDAR_COLUMNS],
        double_columns_ddl(*get_derived_columns(preset)),
    ]
    schema = ", ".join(columns)
    return Table(
        f"{preset.name}/features", schema, BAR_KEY, cluster=BY_QUARTER, grouped=True
    )


def get_releases_table(preset: Preset) -> Table:
    """Return the table definition for the macro releases used by a preset's stored features."""
    key = ("series_id", "obs_date", "released_on")
    return Table(f"{preset.name}/releases", SCHEMAS["macro_observations"], key)


def refresh_features(
    store: Store, downloads: DataFrame, releases: DataFrame, preset: Preset = SEQUENCE
) -> DataFrame:
    """Merge downloads and releases, and return the same features as a full rebuild.

    Both inputs may arrive in arbitrary batches, out of order and more than once. A changed bar
    invalidates its symbol's rows from that date onwards, and a release invalidates the rows whose
    macro features it changes. Affected symbols are recomputed, but only stale rows are replaced.
    All changes are committed atomically.
    """
    table = get_features_table(preset)
    with store.transaction(), temporary_stages(store.spark):
        revised_keys = _merge_releases(store, releases, preset)
        merge_downloads(store, downloads)
        changes = stage_lookup(_detect_changes(store, downloads, revised_keys, preset))
        bar_date = col("bar_date")
        is_stale = (bar_date >= col("since")) | array_contains("revised", bar_date)
        bars = stored_bars(store, changes)
        features = build_feature_table(
            bars, store.read(get_releases_table(preset)), preset
        )
        store.replace(
            table, changes, filter_by_scope(features, changes, is_stale), is_stale
        )
    return store.read(table)


def _detect_changes(
    store: Store, downloads: DataFrame, revised_keys: DataFrame, preset: Preset
) -> DataFrame:
    """Return each changed symbol's stale dates: all from ``since`` onwards, plus ``revised``."""
    start_dates = downloads.groupBy("symbol").agg(F.min("bar_date").alias("since"))
    if preset.target_lead:
        # A row also depends on the future bar that provides its target.
        target_date = F.max("bar_date").over(
            DAILY.window().rowsBetween(0, preset.target_lead)
        )
        bar_dates = (
            store.read(PRICE_HISTORY).select(*BAR_KEY).join(start_dates, "symbol")
        )
        stale_dates = bar_dates.withColumn("reach", target_date).filter(
            "reach >= since"
        )
        start_dates = stale_dates.groupBy("symbol").agg(
            F.min("bar_date").alias("since")
        )
    revised_dates = revised_keys.groupBy("symbol").agg(
        collect_list("bar_date").alias("revised")
    )
    return start_dates.join(revised_dates, "symbol", "full")


def _merge_releases(store: Store, releases: DataFrame, preset: Preset) -> DataFrame:
    """Upsert the releases and return the keys of stored bars whose macro features changed."""
    table = get_releases_table(preset)
    store.create(table, PRICE_HISTORY)
    existing_releases = store.read(table)
    bar_keys = store.read(PRICE_HISTORY).select(*BAR_KEY)
    is_model_series = col("series_id").isin(*MODEL_SERIES.values())
    new_releases = (
        table.conform(releases).filter(is_model_series).subtract(existing_releases)
    )
    if new_releases.isEmpty():
        return bar_keys.limit(0)
    store.upsert(table, new_releases)
    macro_changes = struct(*MACRO_CHANGES)
    before = with_macro_changes(bar_keys, existing_releases, preset).select(
        *BAR_KEY, macro_changes.alias("before")
    )
    after = with_macro_changes(before, store.read(table), preset)
    return stage(
        after.filter(~macro_changes.eqNullSafe(col("before"))).select(*BAR_KEY)
    )
