"""Streaming over an inbox of delivered ';'-separated application files.

The file stream source (``binaryFile`` format, whose ``content`` column is
never read here) reports which files arrived in a micro-batch. Each batch's
files are then read with the batch CSV reader, which maps columns by their
header names and numbers lines per file; a file's modification time is its
arrival time ``received_at``. The resulting raw lines go to any of the
micro-batch handlers of ``starmart.streaming.intake``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.csv import CSV_FILES, read_application_csv

Handler = Callable[[DataFrame, int], None]

# The fixed schema of the binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def csv_file_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of (path, modificationTime) for every CSV file landing under ``inbox``."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", CSV_FILES).option("recursiveFileLookup", True))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(inbox).select("path", "modificationTime")


def raw_lines_of(spark: SparkSession, files: DataFrame, inbox_root: str) -> DataFrame | None:
    """Raw application lines of the files listed in ``files`` (path, modificationTime).

    The list holds one row per file of one micro-batch (bounded by the
    trigger's file limit), so it is collected to pass the paths to the reader.
    """
    # The reader takes paths as patterns.
    listed = [re.sub(r"([\\*?\[\]{}])", r"\\\1", r["path"]) for r in files.select("path").collect()]
    if not listed:
        return None
    return read_application_csv(spark, listed, inbox_root=inbox_root, line_breaks=True, arrival=True)


def from_csv_files(spark: SparkSession, inbox_root: str, handler: Handler) -> Handler:
    """Wrap a raw-line micro-batch handler so that it takes batches of delivered files."""
    def handle(files: DataFrame, batch_id: int) -> None:
        lines = raw_lines_of(spark, files, inbox_root)
        if lines is not None:
            handler(lines, batch_id)
    return handle
