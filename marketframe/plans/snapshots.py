"""Jobs for the price snapshots that AutoML runs persist before training."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import snapshots
from marketframe.presets import AUTOML
from marketframe.runs.inputs import MarketData
from marketframe.sources.landed import read_table
from marketframe.sources.run_logs import scan_runs
from marketframe.sources.store import Store
from marketframe.tables import automl


def open_snapshot_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Store:
    """Open a store, initialising its snapshot table from the landed snapshots if it is missing."""
    store = Store(spark, store_dir)
    store.create_from(
        automl.FETCHED_DATA, read_table(spark, data_dir, "price_snapshots")
    )
    return store


def snapshot_prices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Snapshot a new run's input prices under the next run ID and return all snapshots."""
    store = open_snapshot_store(spark, data_dir, store_dir)
    with store.transaction():
        features = MarketData(data_dir).features(spark, AUTOML)
        automl.snapshot_prices(store, features, automl.next_run_id(store))
    return store.read(automl.FETCHED_DATA)


def purge_unfinished_runs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the snapshots of unfinished runs and return the kept and removed row counts."""
    store = open_snapshot_store(spark, data_dir, store_dir)
    return automl.purge_unfinished(store, scan_runs(spark, data_dir))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes to each symbol's price snapshot between consecutive runs."""
    return snapshots.count_snapshot_revisions(
        read_table(spark, data_dir, "price_snapshots")
    )
