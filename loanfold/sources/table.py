"""Tables stored as plain Parquet directories with a commit log.

Each write goes to a new directory under ``data/``, with one subdirectory per partition, and becomes
visible only once it is committed to ``ledger/``. A failed job therefore leaves the table unchanged,
a restarted job can see what was committed, and a job can read the table it is updating. Data is
never deleted, even by a reset. Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanfold.files import FileSystem, collect_names, literally
from loanfold.functions.literals import identifier

WriteMode = Literal["reset", "append", "replace"]

# Partition values can be arbitrary strings, so directory names use a hash of the value.
PARTITION_COLUMN = "part"
DEFAULT_PARTITION = "rows"


def parse_write_mode(create_flag: str) -> WriteMode:
    """Return ``reset`` if the create flag is Y or y, and ``append`` otherwise."""
    return "reset" if create_flag in ("Y", "y") else "append"


@dataclass(frozen=True)
class CommitLogEntry:
    """A committed write, with the number of the run or micro-batch that produced it.

    ``reset`` supersedes all earlier data, ``replace`` overwrites the partitions in ``parts``, and
    ``append`` only adds rows. Empty partitions have no entry in ``subfolders``.
    """

    folder: str
    mode: WriteMode
    parts: Sequence[str]
    run: int
    subfolders: Sequence[str] = ()


class Table:
    """A Parquet table with a commit log, stored at ``path``.

    ``part_of`` is the SQL expression for a row's partition value, such as its batch or day.
    Partitions can be read and overwritten independently. With ``order_by``, each partition is
    rebalanced into large files and each file is sorted. Without it, every task writes one file per
    table partition it holds, which suits input that is already clustered by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part_of: str | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.part_of = part_of
        self.order_by = order_by
        self._files = FileSystem(spark, path)
        self._ledger: list[CommitLogEntry] = []
        self._schemas: dict[str, StructType] = {}
        self._view: str | None = None

    def ledger(self) -> list[CommitLogEntry]:
        """Return all commit log entries, oldest first."""
        while self._files.exists(path := self._entry_path(len(self._ledger))):
            self._ledger.append(
                CommitLogEntry(**json.loads(self._files.read_text(path)))
            )
        return list(self._ledger)

    def exists(self) -> bool:
        return bool(self.ledger())

    def last_run(self) -> int:
        """Return the run number of the latest commit, or 0 for a new table."""
        return self._ledger[-1].run if self.exists() else 0

    def has_run(self, run: int | None) -> bool:
        """Return whether ``run`` is already committed, in which case a retry must not write."""
        return run is not None and self.exists() and self.last_run() >= run

    def finished_parts(self) -> dict[str, int]:
        """Map each partition written since the last reset to the latest run that wrote it."""
        return {
            part: entry.run for entry in self._since_reset() for part in entry.parts
        }

    def parts_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [
            part for (part,) in collect_names(df.selectExpr(self.part_of).distinct())
        ]

    def write(
        self,
        df: DataFrame,
        mode: WriteMode = "append",
        partitions: Iterable[str] | None = None,
        run: int | None = None,
    ) -> list[str]:
        """Write and commit ``df``, using the next run number unless ``run`` is given.

        Returns the partition values, inferred from the written data if ``partitions`` is omitted.
        """
        if mode == "replace" and (partitions is None or self.part_of is None):
            raise ValueError(
                "a replacing write must name parts of a table that has them"
            )
        version = len(self.ledger())
        if mode != "reset" and version:
            self._require_stored_schema(df)
        entry = CommitLogEntry(
            folder=f"{version:08d}-{uuid.uuid4().hex}",
            mode=mode,
            parts=sorted(partitions or ()),
            run=self.last_run() + 1 if run is None else run,
        )
        self.write_files(df, entry)
        entry = self._as_written(entry, df.schema, find_parts=partitions is None)
        self._files.publish_text(self._entry_path(version), json.dumps(asdict(entry)))
        self._ledger.append(entry)
        self._schemas = {entry.folder: df.schema}
        self._renew_view()
        return list(entry.parts)

    def write_files(self, df: DataFrame, entry: CommitLogEntry) -> None:
        """Write the data files for an entry that has not been committed yet."""
        folder = self._data_path(entry.folder)
        if self.part_of is None:
            df.write.parquet(f"{folder}/{DEFAULT_PARTITION}")
            return
        df = df.selectExpr("*", f"md5({self.part_of}) AS {PARTITION_COLUMN}")
        if self.order_by:
            df = df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
                PARTITION_COLUMN, *self.order_by
            )
        df.write.partitionBy(PARTITION_COLUMN).parquet(folder)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``, opening no other files."""
        return self.open(self.live_folders(partitions))

    def open(
        self, relative_paths: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given directories or files under ``data/``."""
        paths = (literally(self._data_path(path)) for path in relative_paths)
        return self.spark.read.schema(schema or self._stored_schema()).parquet(*paths)

    def live_folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List the current snapshot's directories under ``data/``, for all or given partitions."""
        folders_by_partition: dict[str, list[str]] = {}
        for entry in self._since_reset():
            if entry.mode == "replace":
                folders_by_partition.update(
                    (_partition_dir(part), []) for part in entry.parts
                )
            for name in entry.subfolders:
                folders_by_partition.setdefault(name, []).append(
                    f"{entry.folder}/{name}"
                )
        selected = (
            folders_by_partition
            if partitions is None
            else set(map(_partition_dir, partitions))
        )
        return sorted(
            folder for name in selected for folder in folders_by_partition.get(name, ())
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete while no job is running."""
        live = set(self.live_folders())
        in_use = {folder.partition("/")[0] for folder in live}
        in_use.update(entry.folder for entry in self.ledger()[-1:])
        unused = set(self._files.names(f"{self.path}/data")) - in_use
        for entry in self.ledger():
            if entry.folder in in_use:
                unused |= {f"{entry.folder}/{name}" for name in entry.subfolders} - live
        return [self._data_path(folder) for folder in sorted(unused)]

    def publish(self, view_name: str) -> None:
        """Register the current snapshot as a catalog view, refreshed on this instance's writes.

        The view references plain Parquet directories, so SQL can query it without this library.
        """
        self._view = view_name
        self._renew_view()

    def _renew_view(self) -> None:
        if self._view is None or not self.exists():
            return
        folders = ",".join(self.live_folders() or [self._newest_folder()])
        path_glob = identifier(
            f"{literally(self._files.qualified(self.path))}/data/{{{folders}}}"
        )
        view = ".".join(map(identifier, self._view.split(".")))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{path_glob}"
        )

    def _as_written(
        self, entry: CommitLogEntry, schema: StructType, find_parts: bool
    ) -> CommitLogEntry:
        """Return the entry with its written partitions. Empty writes get a schema-only file."""
        if self.part_of is None:
            return replace(entry, subfolders=[DEFAULT_PARTITION])
        folder = self._data_path(entry.folder)
        subfolders = [
            name
            for name in self._files.names(folder)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        if not subfolders:
            self.open([], schema).write.parquet(f"{folder}/{DEFAULT_PARTITION}")
        elif find_parts:
            entry = replace(
                entry, parts=sorted(self.parts_in(self.open([entry.folder], schema)))
            )
        if not set(subfolders) <= set(map(_partition_dir, entry.parts)):
            raise ValueError(
                f"rows for {self.path} lie outside the parts that were named"
            )
        return replace(entry, subfolders=subfolders)

    def _since_reset(self) -> list[CommitLogEntry]:
        commits = self.ledger()
        reset_versions = [
            version for version, entry in enumerate(commits) if entry.mode == "reset"
        ]
        return commits[max(reset_versions, default=0) :]

    def _newest_folder(self) -> str:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        latest_entry = self._ledger[-1]
        return f"{latest_entry.folder}/{next(iter(latest_entry.subfolders), DEFAULT_PARTITION)}"

    def _stored_schema(self) -> StructType:
        folder = self._newest_folder()
        commit_folder = folder.partition("/")[0]
        if commit_folder not in self._schemas:
            stored_df = self.spark.read.parquet(literally(self._data_path(folder)))
            self._schemas = {commit_folder: stored_df.schema}
        return self._schemas[commit_folder]

    def _require_stored_schema(self, df: DataFrame) -> None:
        stored_schema = self._stored_schema().simpleString()
        incoming_schema = df.schema.simpleString()
        if stored_schema != incoming_schema:
            raise ValueError(
                f"{self.path} holds {stored_schema}, so it cannot take {incoming_schema}"
            )

    def _entry_path(self, version: int) -> str:
        return f"{self.path}/ledger/{version:08d}.json"

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"


def _partition_dir(part: str) -> str:
    return f"{PARTITION_COLUMN}={hashlib.md5(part.encode(), usedforsecurity=False).hexdigest()}"
