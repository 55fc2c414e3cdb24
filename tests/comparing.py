"""Compare two results ignoring row order, with a tolerance for floating-point aggregates."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, allowing rounding differences in double columns only."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_signatures(actual) == _column_signatures(expected)
    assert actual.num_rows == expected.num_rows
    for (row, doubles), (expected_row, expected_doubles) in zip(
        _sorted_rows(actual), _sorted_rows(expected)
    ):
        assert row == expected_row
        assert all(map(_is_close, doubles.values(), expected_doubles.values())), (
            row,
            doubles,
            expected_doubles,
        )


def _column_signatures(table: pa.Table) -> list[str]:
    return [field.simpleString() for field in from_arrow_schema(table.schema)]


def _sorted_rows(table: pa.Table) -> list[tuple[dict, dict]]:
    double_columns = [
        field.name for field in table.schema if field.type == pa.float64()
    ]
    rows = [
        (row, {name: row.pop(name) for name in double_columns})
        for row in table.to_pylist()
    ]
    return sorted(rows, key=lambda row: repr(row).replace("-0.0,", "0.0,"))


def _is_close(one: float | None, other: float | None) -> bool:
    if one is None or other is None:
        return one is other
    return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
