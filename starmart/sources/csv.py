"""Reading delivered ';'-separated application files.

Every file names its columns itself: they may come in any order and with
further ones between them. All files are read in one scan as rows of plain text
cells. The first row of a file is its header, which is looked up for each line of
the file, so a value can never end up under another file's column. The widest header
gives the number of cells; only lines of another width are counted field by field.

Line numbers need no file in one task: a split is read in order by one task, so
the position inside it comes from ``monotonically_increasing_id``; the lines of earlier
splits of the same file are added from a table with one row per split, which also
carries the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from starmart.defaults import RAW_TEXT_COLUMNS

# Names that end in .csv, in any case.
CSV_FILES = "*.[cC][sS][vV]"


def normalize_header(name: F.Column) -> F.Column:
    """Header normalisation: strip (a byte order mark too), lower-case, every space becomes '_'."""
    return F.replace(F.lower(F.regexp_replace(name, r"^[\s\uFEFF]+|\s+$", "")), F.lit(" "), F.lit("_"))


def read_application_csv(spark: SparkSession, paths: str | Sequence[str], inbox_root: str | None = None,
                         sep: str = ";", required: Sequence[str] = RAW_TEXT_COLUMNS,
                         line_breaks: bool = False, arrival: bool = False) -> DataFrame:
    """Read application CSV files into text columns plus ``source_file`` and ``line_no``.

    ``source_file`` is the file path relative to ``inbox_root`` (the full
    path when it is not given); ``line_no`` is the 1-based data line. An
    empty field, quoted or not, is null. A missing path, a file without a
    required column and a line with more fields than its header are errors.

    With ``line_breaks`` a quoted value may hold line breaks; each file is then read by one
    task. With ``arrival`` the column ``received_at`` holds the file's modification time (UTC, whole seconds).
    """
    def reader() -> DataFrameReader:
        return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", CSV_FILES)

    paths = paths if isinstance(paths, str) else list(paths)
    cells = [f"_c{i}" for i in range(_widest_header(reader().text(paths), sep))]
    raw = (reader().schema(", ".join(f"{c} string" for c in [*cells, "_record"]))
           .option("header", False).option("sep", sep).option("quote", '"').option("escape", '"')
           .option("multiLine", line_breaks).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_record").option("columnPruning", False).csv(paths))
    rows = raw.select(
        F.array(*cells).alias("_cells"),
        # The reader keeps the text of a line if it has more or fewer fields than there are cells.
        F.coalesce(_fields("_record", sep), F.lit(len(cells))).alias("_fields"),
        _decoded(F.col("_metadata.file_path")).alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.monotonically_increasing_id().alias("_pos"))
    per_split = rows.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"),
        F.min_by(F.struct("_cells", "_fields"), "_pos").alias("_header"))
    file = Window.partitionBy("_path").orderBy("_block")
    header = F.first("_header").over(file)
    splits = per_split.select(
        "_path", "_block", "_first", F.transform(header["_cells"], normalize_header).alias("_names"),
        header["_fields"].alias("_width"),
        F.coalesce(F.sum("_n").over(file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    splits = splits.select("_path", "_block", "_first", "_offset", "_width", *(
        _checked(F.array_position("_names", F.lit(c)).cast("int"), lambda at: at > 0, F.concat(
            F.lit(f"application file lacks the required column {c}: "), "_path")).alias(f"_at_{c}") for c in required))
    lines = rows.join(splits, ["_path", "_block"])
    number = _checked((F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int"), lambda _: F.col("_fields") <= F.col("_width"), F.concat(
        F.lit("application file has a line with more fields than its header: "), "_path"))
    seconds = F.unix_seconds("_modified")
    received = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    lines = lines.select(
        _relative(F.col("_path"), inbox_root).alias("source_file"), number.alias("line_no"),
        *([received.alias("received_at")] if arrival else []),
        *(_text(F.element_at("_cells", F.col(f"_at_{c}"))).alias(c) for c in required))
    return lines.where("line_no > 0")


def _fields(line: str, sep: str) -> F.Column:
    """The number of fields of a line; separators inside quotes are none."""
    plain = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(plain) - F.length(F.replace(plain, F.lit(sep), F.lit(""))) + 1


def _widest_header(lines: DataFrame, sep: str) -> int:
    """The most fields in the first line of any file; 1 if there are no lines."""
    placed = lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("pos"))
    first = placed.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "pos").alias("line"))
    return first.agg(F.max(_fields("line", sep))).first()[0] or 1


def _decoded(path: F.Column) -> F.Column:
    """The plain path; a plus sign stands for itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _checked(value: F.Column, valid, message: F.Column) -> F.Column:
    return F.when(valid(value), value).otherwise(F.raise_error(message).cast("int"))


def _text(cell: F.Column) -> F.Column:
    return F.when(cell != "", cell)


def _relative(path_col: F.Column, inbox_root: str | None) -> F.Column:
    """The path below ``inbox_root``, or the full path when it lies elsewhere."""
    if not inbox_root:
        return path_col
    plain = F.regexp_replace(path_col, "^file:(//)?", "")
    root = inbox_root.rstrip("/").removeprefix("file://").removeprefix("file:")
    return F.when(plain.startswith(root + "/"),
                  F.substring(plain, len(root) + 2, 1 << 30)).otherwise(path_col)
