"""Helpers for comparing a job's output with expected rows or its reference SQL statement."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from holdfast import DEFAULT_AS_OF
from holdfast.plain_sql import render_statement

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(source: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run ``sql`` in DuckDB, with the input tables of ``source`` as views."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(sql)


def _row_sort_key(row: Sequence) -> list:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for a, b in zip(actual_rows, expected_rows, strict=True):
        assert len(a) == len(b) and all(map(_values_match, a, b)), f"{a} instead of {b}"


def assert_matches_sql(
    actual: DataFrame, source: str | Path, name: str, as_of: date = DEFAULT_AS_OF
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the SQL statement ``name``."""
    expected = run_sql(source, render_statement(name, as_of))
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(actual, expected.fetchall())


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float | None:
    """Compute the AUC by brute force over all positive-negative pairs."""
    scores = np.array(list(scores))
    is_positive = np.array(list(labels), dtype=bool)
    margins = np.subtract.outer(scores[is_positive], scores[~is_positive])
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
