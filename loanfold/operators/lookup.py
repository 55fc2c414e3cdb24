"""Look up loans by id in a stored loan table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from loanfold.files import MAX_COLLECTED_NAMES
from loanfold.functions.literals import in_list
from loanfold.sources.table import Table

LoanIds = str | Collection[str] | DataFrame


class LoanFinder:
    """Looks up loans through an id-to-file index stored alongside the loan table's data.

    The batch cannot be derived from an id, so without the index a lookup would open every file.
    The index and data files are sorted by id, so Parquet statistics let reads skip most of each.
    """

    def __init__(self, table: Table) -> None:
        self.table = table
        self.index = Table(table.spark, f"{table.path}/index")

    def update_index(self) -> None:
        """Index the files written since the last update, reading only their ids."""
        write_count = len(self.table.ledger())
        if self.index.has_run(write_count):
            return
        file_expr = "substring_index(_metadata.file_path, '/', -3) AS file"
        entries = (
            self.table.open(self._unindexed_folders())
            .selectExpr("ln_id", file_expr)
            .distinct()
        )
        sorted_entries = entries.repartitionByRange("ln_id").sortWithinPartitions(
            "ln_id"
        )
        self.index.write(sorted_entries, "append", run=write_count)

    def find(self, ids: LoanIds) -> DataFrame:
        """Return the full rows for an id, a collection of ids, or a DataFrame's ``ln_id`` column.

        Writes that have not been indexed yet are scanned in full, so the result is always
        up to date.
        """
        scan_paths = self._unindexed_folders()
        if self.index.exists():
            live_folders = set(self.table.live_folders())
            files = (
                _filter_by_ids(self.index.read(), ids)
                .select("file")
                .distinct()
                .take(MAX_COLLECTED_NAMES + 1)
            )
            scan_paths += [
                file for (file,) in files if file.rpartition("/")[0] in live_folders
            ]
            if len(files) > MAX_COLLECTED_NAMES:
                scan_paths = live_folders
        return _filter_by_ids(self.table.open(scan_paths), ids)

    def _unindexed_folders(self) -> list[str]:
        unindexed = {
            entry.folder for entry in self.table.ledger()[self.index.last_run() :]
        }
        return [
            folder
            for folder in self.table.live_folders()
            if folder.partition("/")[0] in unindexed
        ]


def _filter_by_ids(df: DataFrame, ids: LoanIds) -> DataFrame:
    if isinstance(ids, DataFrame):
        return df.join(ids.select("ln_id"), "ln_id", "left_semi").select(df.columns)
    return df.where(in_list("ln_id", [ids] if isinstance(ids, str) else ids))
