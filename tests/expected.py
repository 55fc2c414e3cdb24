"""Expected job outputs, computed by running the reference SQL on a data folder."""

from pathlib import Path

import duckdb
import pyarrow as pa

from loanfold import statements
from loanfold.sources.data_folder import TABLES


class ExpectedResults:
    """Runs reference SQL on a data folder in DuckDB, caching each statement's result."""

    def __init__(self, folder: Path | str) -> None:
        self.folder = str(folder)
        self.connection = duckdb.connect()
        for table in TABLES:
            self.connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)

    def of(self, statement_name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {statement_name}")

    def query(self, sql: str) -> pa.Table:
        for name in statements.resolve_dependencies(sql):
            definition = statements.texts()[name]
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS {definition}"
            )
        return pa.table(self.connection.sql(sql))
