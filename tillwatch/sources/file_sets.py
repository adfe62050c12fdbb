"""Sets of source files that Spark lists and reads without collecting their paths into Python."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import BinaryType

from tillwatch.filesystem import FileSystem, literal_path
from tillwatch.schemas import LONG, TEXT, TIME, schema
from tillwatch.session import empty_table

LISTING = schema(file_name=TEXT, size=LONG, modified_at=TIME)
LINES = schema(file_name=TEXT, split=LONG, line=BinaryType())

# Disable glob expansion and checksum file lookups (source files have no checksums).
# Both would fail on a file name containing a colon.
ANY_FILE_NAME = {
    "__globPaths__": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
_SLASHES = "octet_length(_metadata.file_path) - octet_length(replace(_metadata.file_path, '/'))"
_DEPTH = f"{_SLASHES} - IF(contains(_metadata.file_path, '://'), 2, 0)"


@dataclass(frozen=True)
class FileSet:
    """The files directly in ``folder`` whose names match a glob pattern.

    If ``folder`` is a file, it is the only candidate. If it doesn't exist, the set is empty. As in
    any Spark scan, empty files and names starting with ``.`` or ``_`` are ignored.
    """

    spark: SparkSession
    folder: str
    pattern: str = "*"

    def listing(self) -> DataFrame:
        """Return each file's ``file_name``, ``size`` and ``modified_at`` (UTC) without opening it."""
        files_df = self._load("binaryFile")
        if files_df is None:
            return empty_table(self.spark, LISTING)
        modified_at = "timestampadd(MILLISECOND, unix_millis(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
        # Coalesce because Spark plans partitions by file size even when the contents are not read.
        num_tasks = self.spark.sparkContext.defaultParallelism
        return files_df.selectExpr(
            _FILE_NAME, "length AS size", f"{modified_at} AS modified_at"
        ).coalesce(num_tasks)

    def lines(self) -> DataFrame:
        """Return each ``line`` as bytes, with its ``file_name`` and ``split`` offset."""
        lines_df = self._load("text", lineSep="\n")
        if lines_df is None:
            return empty_table(self.spark, LINES)
        return lines_df.selectExpr(
            _FILE_NAME, "_metadata.file_block_start AS split", "binary(value) AS line"
        )

    def newest(self) -> FileSet:
        """Narrow the set to the most recently modified file, if any, breaking ties by ascending name."""
        latest_file = self.listing().orderBy(desc("modified_at"), "file_name").first()
        return (
            replace(self, pattern=literal_path(latest_file.file_name))
            if latest_file
            else self
        )

    def _load(self, file_format: str, **options: str) -> DataFrame | None:
        file_system = FileSystem(self.spark, self.folder)
        if not file_system.exists(self.folder):
            return None
        # Spark lists subfolders either way. Recursive lookup disables partition discovery on them.
        lookup_options = {"pathGlobFilter": self.pattern, "recursiveFileLookup": "true"}
        df = self.spark.read.load(
            self.folder, file_format, **ANY_FILE_NAME, **lookup_options, **options
        )
        return df.filter(f"{_DEPTH} <= {file_system.depth(self.folder) + 1}")
