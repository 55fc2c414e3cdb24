"""Input for the named jobs: a directory with one Parquet table per kind of raw data.

``src_path`` identifies the file that a row comes from or updates. Any cell may be blank or invalid,
and any row may be duplicated. Both update feeds deliver late and duplicate records, but rows with
the same ``update_id`` are identical. A monthly update whose ``op`` is D deletes its loan-month.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanfold.files import STREAM_OPTIONS
from loanfold.layout import DEFAULT_AS_OF, Layouts
from loanfold.mortgage_layouts import lenient_layouts
from loanfold.operators.lines import split_lines
from loanfold.operators.loan_table import LoanBook
from loanfold.operators.records import Records
from loanfold.sources.specs import LEVEL_SCHEMA, SPEC_SCHEMA, read_layouts

AS_OF_SETTING = "spark.loanfold.asOf"

# Each table's base schema, and the layout whose fields are appended as string columns.
TABLES = {
    "field_specs": (SPEC_SCHEMA, None),
    "field_levels": (LEVEL_SCHEMA, None),
    "source_files": ("src_path string, modified_at timestamp", None),
    "release_lines": ("line_id bigint, src_path string, line_text string", None),
    "static_raw": ("src_path string", "static"),
    "monthly_raw": ("src_path string", "monthly"),
    "static_updates": (
        "update_id bigint, sent_at timestamp, src_path string",
        "static",
    ),
    "monthly_updates": (
        "update_id bigint, sent_at timestamp, op string, src_path string",
        "monthly",
    ),
}


def table_schema(name: str, layouts: Layouts | None = None) -> str:
    """Return a table's DDL schema, using the built-in layouts by default."""
    base_schema, layout = TABLES[name]
    fields = getattr(layouts or lenient_layouts(), layout).field_names if layout else []
    return ", ".join([base_schema, *(f"`{field}` string" for field in fields)])


class DataFolder:
    """Reader for the tables at ``<path>/<name>.parquet``, each a single file or a directory.

    If ``layouts`` is omitted, layouts are loaded lazily from the directory's spec tables. Dates
    are then validated against ``as_of``, which falls back to the session setting
    ``spark.loanfold.asOf`` and then to the library default.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of: date | None = None,
        layouts: Layouts | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.as_of = as_of or date.fromisoformat(
            spark.conf.get(AS_OF_SETTING, str(DEFAULT_AS_OF))
        )
        self._given_layouts = layouts

    @cached_property
    def layouts(self) -> Layouts:
        return self._given_layouts or read_layouts(
            self.table("field_specs"), self.table("field_levels"), self.as_of
        )

    @cached_property
    def static(self) -> Records:
        return self.records("static_raw")

    @cached_property
    def monthly(self) -> Records:
        return self.records("monthly_raw")

    @property
    def book(self) -> LoanBook:
        return LoanBook(self.static, self.monthly)

    @property
    def release(self) -> LoanBook:
        """A preview of the next release's loans, parsed from its well-formed lines."""
        lines = self.table("release_lines")
        return LoanBook(
            *(Records(split_lines(lines, layout), layout) for layout in self.layouts)
        )

    def records(self, name: str) -> Records:
        """Read a raw table and pair it with its layout."""
        return Records(
            self.table(name, self.layouts), getattr(self.layouts, TABLES[name][1])
        )

    def table(self, name: str, layouts: Layouts | None = None) -> DataFrame:
        reader = self.spark.read.schema(table_schema(name, layouts))
        return reader.parquet(f"{self.path}/{name}.parquet")

    def stream(self, name: str, layouts: Layouts | None = None) -> DataFrame:
        """Read a table as a file stream.

        The file source requires a directory or a glob, and a glob also matches single-file tables.
        """
        reader = self.spark.readStream.schema(table_schema(name, layouts)).options(
            **STREAM_OPTIONS
        )
        return reader.parquet(f"{self.path}/{{{name}}}.parquet")
