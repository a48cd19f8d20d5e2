"""Compare Spark results against DuckDB results or another DataFrame."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketframe.sources.landed import SCHEMAS

TOLERANCE = {"rtol": 1e-9, "atol": 1e-9}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the landed tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert left.column_names == right.column_names
    assert left.num_rows == right.num_rows
    exact_cols = [
        f.name for f in left.schema if not pa.types.is_floating(_element_type(f.type))
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in [
        *exact_cols,
        *(name for name in left.column_names if name not in exact_cols),
    ]:
        _assert_same_values(left[name], right[name], name)


def _assert_same_values(
    left: pa.ChunkedArray, right: pa.ChunkedArray, name: str
) -> None:
    assert left.is_null().equals(right.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(left.type):
        assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
        _assert_same_values(pc.list_flatten(left), pc.list_flatten(right), name)
    elif pa.types.is_floating(left.type):
        assert left.type == right.type, name
        actual = left.drop_null().to_numpy()
        expected = right.drop_null().to_numpy()
        np.testing.assert_allclose(
            actual, expected, equal_nan=False, err_msg=name, **TOLERANCE
        )
    else:
        assert left.type == right.type, name
        assert left.equals(right), f"{name}: values differ"


def _element_type(dtype: pa.DataType) -> pa.DataType:
    return _element_type(dtype.value_type) if pa.types.is_list(dtype) else dtype
