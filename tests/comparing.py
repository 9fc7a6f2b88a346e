"""Helpers to query an archive with DuckDB and compare tables regardless of row order."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with all timestamps normalized to naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_canonically(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error can only reorder rows that tie on them."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = pa.table({str(i): column for i, column in enumerate(columns)})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, within floating-point tolerance. NaN and null are distinct."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    actual = _sort_canonically(actual)
    expected = _sort_canonically(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if not pa.types.is_floating(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.is_null().equals(expected_col.is_null()), name
        # Weights of 10-digit and 16-digit features are tiny, so the default absolute tolerance would mask errors.
        atol = {"w_epoch": 1e-17, "w_device": 1e-24}.get(name, 1e-9)
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            rtol=1e-7,
            atol=atol,
            err_msg=name,
        )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
