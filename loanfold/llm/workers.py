"""Make this library importable in the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import loanfold
from loanfold.files import FileSystem
from loanfold.session import new_scratch_path

ARCHIVE = "loanfold-sources.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source files to the executors, once per application.

    Skipped if the library was imported from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(loanfold.__file__).parent
    if not package_dir.is_dir() or any(path.endswith(ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = new_scratch_path(spark, "sources")
    fs = FileSystem(spark, folder)
    fs.publish_bytes(f"{folder}/{ARCHIVE}", buffer.getvalue())
    fs.discard_at_exit(folder)
    sc.addPyFile(fs.uri(f"{folder}/{ARCHIVE}"))
