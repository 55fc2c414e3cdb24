"""Test data builders for raw rows and data folders. All loans and firms are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanfold import LoanBook, Records, lenient_layouts
from loanfold.sources.data_folder import TABLES, table_schema

LAYOUTS = lenient_layouts()
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

VALID_STATIC_ROW = dict(
    zip(
        LAYOUTS.static.field_names,
        "740|201001|N|203912|10180|0|1|P|80|30|100000|80|6|R|N|FRM|CA|SF|90000|A|P|360|2"
        "|Elm Lending|Elm Servicing|||||2|".split("|"),
        strict=True,
    )
)
VALID_MONTHLY_ROW = {
    "ln_id": "A",
    "month": "201001",
    "upb": "100000",
    "dq_stat": "0",
    "age": "1",
    "r_term_lgl": "359",
    "cur_rate": "6",
    "defrl": "0",
}


def static_row(
    quarter: str = "2010Q1", folder: str = "/in/", **cells: str | None
) -> dict:
    """Build a static row from valid defaults, overridden by ``cells``."""
    return {"src_path": f"{folder}loans_{quarter}.txt", **VALID_STATIC_ROW, **cells}


def monthly_row(
    quarter: str = "2010Q1", folder: str = "/in/", **cells: str | None
) -> dict:
    """Build a monthly row from valid defaults, overridden by ``cells``."""
    return {
        "src_path": f"{folder}loans_time_{quarter}.txt",
        **VALID_MONTHLY_ROW,
        **cells,
    }


def as_update(row: dict, update_id: int, seconds: float = 0, op: str = "U") -> dict:
    sent_at = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)
    return {**row, "update_id": update_id, "sent_at": sent_at, "op": op}


def as_line(row: dict) -> str:
    layout = LAYOUTS.monthly if "month" in row else LAYOUTS.static
    cells = (row.get(name) or "" for name in layout.field_names)
    return "|".join(
        '"' + c.replace('"', '""') + '"' if {'"', "|"} & set(c) else c for c in cells
    )


def make_release_lines(rows: list[dict]) -> list[dict]:
    """Convert rows to release lines, preserving any existing ``line_text``."""
    return [
        {"line_id": n, "line_text": as_line(row), **row} for n, row in enumerate(rows)
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (
        column.replace("`", "").split()
        for column in table_schema(table_name).split(",")
    )
    return pa.Table.from_pylist(
        rows, pa.schema((name, ARROW_TYPES[t]) for name, t in columns)
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def static_records(spark: SparkSession, rows: list[dict]) -> Records:
    return Records(make_dataframe(spark, "static_raw", rows), LAYOUTS.static)


def monthly_records(spark: SparkSession, rows: list[dict]) -> Records:
    return Records(make_dataframe(spark, "monthly_raw", rows), LAYOUTS.monthly)


def make_loan_book(
    spark: SparkSession, static: list[dict], monthly: list[dict]
) -> LoanBook:
    return LoanBook(static_records(spark, static), monthly_records(spark, monthly))


def make_spec_tables() -> dict[str, list[dict]]:
    """Build spec tables from the built-in layouts, with shortened MSA and ZIP code lists."""
    areas = {"msa_d": ("00000", "10180", "10420"), "zip": ("10000", "90000")}
    specs, levels = [], []
    for layout in LAYOUTS:
        for pos, field in enumerate(layout.fields):
            spec_id = f"{layout.name}.{field.name}"
            identifiers = {
                "spec_id": spec_id,
                "layout": layout.name,
                "pos": pos,
                "field": field.name,
            }
            placeholders = {
                "missing_text": field.missing,
                "default_text": field.default,
            }
            specs.append({**vars(field), **identifiers, **placeholders})
            levels += [
                {"spec_id": spec_id, "code": c}
                for c in areas.get(field.name, field.codes)
            ]
    return {"field_specs": specs, "field_levels": levels}


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data folder. Omitted tables are empty, except the spec tables."""
    folder.mkdir(exist_ok=True)
    tables = make_spec_tables() | tables
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
