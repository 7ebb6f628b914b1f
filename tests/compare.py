"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a statement in an in-process DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table, casting timestamps to epoch microseconds so they are time zone independent."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return to_arrow_table(data).to_pandas()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls last."""
    table = to_arrow_table(data)
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    left = _sort_table(to_arrow_table(actual))
    right = _sort_table(to_arrow_table(expected))
    assert list(zip(left.column_names, left.schema.types)) == list(
        zip(right.column_names, right.schema.types)
    )
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            values = (table[name].to_numpy() for table in (left, right))
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-10, err_msg=name)
        else:
            assert left[name].equals(right[name]), name


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.take(
        pc.sort_indices(table, [(name, "ascending") for name in sort_columns])
    )
