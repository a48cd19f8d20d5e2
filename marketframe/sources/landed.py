"""Schemas and readers for the landed input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructType

from marketframe.functions.dates import utc_date
from marketframe.functions.numeric import finite_or_null
from marketframe.sources import files

BAR_VALUES = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close_price",
    "volume",
)
INTRADAY_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")


def double_columns_ddl(*names: str) -> str:
    """Return DDL that declares the given columns as doubles."""
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "price_bars": f"symbol string, bar_date date, {double_columns_ddl(*BAR_VALUES)}, fetched_at timestamp",
    "macro_observations": "series_id string, obs_date date, obs_value double, released_on date",
    "price_files": "file_id bigint, ticker string, fetched_at timestamp, body string",
    "intraday_bars": (
        f"symbol string, bar_time timestamp, {double_columns_ddl(*INTRADAY_VALUES)}, received_at timestamp"
    ),
    "model_runs": (
        "execution_id bigint, symbol string, preset string, run_date date, target_mean double, "
        "target_scale double, config_settings string, model_parameters string"
    ),
    "run_predictions": (
        "execution_id bigint, bar_date date, split_name string, label double, prediction double"
    ),
    "epoch_losses": "execution_id bigint, epoch int, loss double, val_loss double",
    "tuning_trials": (
        "trial_id bigint, execution_id bigint, tuner string, units int, batch_size int, "
        "epochs int, dropout_rate double, optimizer string, fold int, score double"
    ),
    "price_snapshots": f"execution_id bigint, symbol string, bar_date date, {double_columns_ddl(*BAR_VALUES)}",
    "stored_forecasts": "symbol string, forecast_date date, forecast double",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


class Excerpt(str):
    """A directory of landed tables with read-time filters on the daily and intraday bars.

    Bars are filtered to ``symbols`` and the date range ``[start, end)``; ``None`` disables a
    filter. Every job accepts an excerpt as its ``data_dir``.
    """

    def __new__(
        cls,
        data_dir: str,
        symbols: Sequence[str] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> "Excerpt":
        excerpt = super().__new__(cls, data_dir)
        excerpt.limits = (symbols, start, end)
        return excerpt


def filter_to_excerpt(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Filter a bar table if ``data_dir`` is an :class:`Excerpt`; otherwise return ``df`` as is."""
    if not isinstance(data_dir, Excerpt) or table not in (
        "price_bars",
        "intraday_bars",
    ):
        return df
    return filter_bars(df, *data_dir.limits)


def filter_bars(
    bars: DataFrame, symbols: Sequence[str] | None, start: date | None, end: date | None
) -> DataFrame:
    """Filter daily or intraday bars to ``symbols`` and the date range ``[start, end)``."""
    bar_date = col("bar_date") if "bar_date" in bars.columns else utc_date("bar_time")
    if symbols is not None:
        bars = bars.filter(col("symbol").isin(list(symbols)))
    if start:
        bars = bars.filter(bar_date >= start)
    return bars.filter(bar_date < end) if end else bars


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of a landed table: ``<table>.parquet``, falling back to ``<table>.csv``."""
    stem = f"{str(data_dir).rstrip('/')}/{table}"
    for path in (f"{stem}.parquet", f"{stem}.csv"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"Found neither {stem}.parquet nor {stem}.csv")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed table with its declared schema, failing on a schema mismatch."""
    path = table_path(spark, data_dir, table)
    schema = StructType.fromDDL(SCHEMAS[table])
    df = spark.read.load(path, schema=schema, **reader_options(spark, path, table))
    return filter_to_excerpt(df.select(*schema.names), data_dir, table)


def reader_options(spark: SparkSession, path: str, table: str) -> dict:
    """Return batch or streaming options for reading a table's files, including subdirectories.

    A CSV table needs a header with exactly the declared columns and is validated on read.
    A Parquet table is validated here because Spark would fill a missing column with nulls.
    """
    if path.endswith(".csv"):
        csv_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
        return {"format": "csv", "recursiveFileLookup": True, **csv_options}
    expected = StructType.fromDDL(SCHEMAS[table])
    actual = spark.read.parquet(path, recursiveFileLookup=True).schema
    # Columns missing from the files may be partition columns, which a recursive lookup ignores.
    has_all_columns = set(expected.names) <= set(actual.names)
    validate_schema(
        actual if has_all_columns else spark.read.parquet(path).schema, expected, table
    )
    return {"format": "parquet", "recursiveFileLookup": has_all_columns}


def validate_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise :class:`SchemaMismatchError` if an expected column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: finite_or_null(name) for name in double_cols})
