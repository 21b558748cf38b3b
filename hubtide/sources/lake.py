"""Reading hourly JSON-lines files from the lake.

Files are read as text and each non-blank line is parsed with the fixed
event schema (``from_json`` with a corrupt-record column).  Reading text
first keeps the corrupt flag independent of which columns a caller selects,
and blank lines are dropped before parsing.  A line that is not one JSON
object gives a row whose fields are all NULL; an unreadable ``created_at``
gives NULL in that field alone; both set ``corrupt``.

Lake layout: ``<lake>/data/YYYY-MM-DD/YYYY-MM-DD-H.json.gz`` with the hour
not zero-padded.  Gzip is recognised from the extension; each file is one
(unsplittable) scan task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubtide.functions.lake import source_day_of, source_hour_of
from hubtide.functions.time import parse_instant
from hubtide.schema import CORRUPT_FIELD, EVENT_COLUMNS, PARSE_SCHEMA
from hubtide.session import configure

_PARSE_OPTIONS = {"mode": "PERMISSIVE",
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                  "columnNameOfCorruptRecord": CORRUPT_FIELD}


def _day_text(day) -> str:
    if isinstance(day, str):
        return dt.date.fromisoformat(day).isoformat()
    return day.isoformat()


def day_folder(lake: str, day) -> str:
    """Folder of one lake day."""
    return f"{lake.rstrip('/')}/data/{_day_text(day)}"


def hour_file(lake: str, day, hour: int) -> str:
    """Path of one hourly file."""
    d = _day_text(day)
    return f"{lake.rstrip('/')}/data/{d}/{d}-{int(hour)}.json.gz"


def object_name(path: Column) -> Column:
    """Object name of a lake file relative to the lake root
    (``data/D/D-H.json.gz``), taken from a full file path."""
    rel = F.regexp_extract(path, r"(data/[^/]+/[^/]+)$", 1)
    return F.when(rel != "", rel).otherwise(path)


def scan_lines(spark: SparkSession, paths) -> DataFrame:
    """Every line of the given files or folders, unparsed.

    Columns: ``lake_file`` (object name), ``source_day``, ``source_hour``
    (from the file name) and ``line`` (exact text, no newline).  Lines are
    split on ``\\n`` only, so carriage returns inside a line are kept.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("lineSep", "\n").text(list(paths))
    name = object_name(F.col("_metadata.file_path"))
    return raw.select(name.alias("lake_file"),
                      source_day_of(name).alias("source_day"),
                      source_hour_of(name).alias("source_hour"),
                      F.col("value").alias("line"))


def non_blank(line: Column) -> Column:
    """A line holding something other than white space."""
    return line.rlike(r"\S")


def parse_lines(lines: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Parse a ``line`` column into event columns plus ``corrupt`` and
    ``reason``.

    Blank lines give no row.  ``reason`` is ``not_json`` for a line that is
    not one JSON object, ``bad_value`` when a declared field has the wrong
    JSON type, ``bad_time`` when ``created_at`` is not an ISO-8601 instant,
    and NULL for a clean line.  Columns listed in ``keep`` are carried
    through in front.
    """
    configure(lines.sparkSession)
    keep = list(keep)
    # from_json ignores what follows the first value; as the only item of an array it must stand alone.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1, F.lit(False))
    parsed = lines.where(non_blank(F.col("line"))).select(
        *keep, "line", alone.alias("_alone"),
        F.when(alone, F.from_json("line", PARSE_SCHEMA, _PARSE_OPTIONS)).alias("_j"))
    created = parse_instant(F.col("_j.created_at"))
    bad_record = F.col(f"_j.{CORRUPT_FIELD}").isNotNull()
    bad_time = F.col("_j.created_at").isNotNull() & created.isNull()
    reason = (F.when(~F.col("_alone"), "not_json")
              .when(bad_record & F.json_object_keys("line").isNull(), "not_json")
              .when(bad_record, "bad_value")
              .when(bad_time, "bad_time"))
    fields = [created.alias("created_at") if c == "created_at"
              else F.col(f"_j.{c}").alias(c) for c in EVENT_COLUMNS]
    return parsed.select(*keep, "line", *fields,
                         (~F.col("_alone") | bad_record | bad_time).alias("corrupt"),
                         reason.alias("reason"))


def list_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Object listing of the lake's day folders (``object_name``,
    ``length``, ``modification_time``), taken from file metadata only: the
    file contents are never read."""
    files = (spark.read.format("binaryFile")
             .load(f"{lake.rstrip('/')}/data/*")
             .select("path", "length", "modificationTime"))
    return files.select(object_name(F.col("path")).alias("object_name"),
                        F.col("length"), F.col("modificationTime").alias("modification_time"))


def scan_landed(spark: SparkSession, landed: str) -> DataFrame:
    """Events of a lake re-organised by ``land_raw``
    (``source_day=D/source_hour=H`` folders), with the same file columns
    as the hourly layout."""
    lines = scan_lines(spark, f"{landed.rstrip('/')}/source_day=*/source_hour=*/*")
    return parse_lines(lines, ["source_day", "source_hour"])


def scan_permissive(spark: SparkSession, paths) -> DataFrame:
    """Events of the given files with the ``corrupt`` flag; never fails on
    content."""
    return parse_lines(scan_lines(spark, paths)).select(*EVENT_COLUMNS, "corrupt")


def scan_events(spark: SparkSession, paths) -> DataFrame:
    """Events of the given files with the fixed nested schema."""
    return parse_lines(scan_lines(spark, paths)).select(*EVENT_COLUMNS)


def scan_day(spark: SparkSession, lake: str, day, with_file: bool = False) -> DataFrame:
    """Events of every file in one day's folder, chosen by folder and not
    by event time.  A missing folder raises ``PATH_NOT_FOUND``."""
    lines = scan_lines(spark, day_folder(lake, day))
    keep = ["lake_file", "source_day", "source_hour"] if with_file else []
    return parse_lines(lines, keep).select(*keep, *EVENT_COLUMNS, "corrupt")


def existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """The paths that exist, in the given order (driver metadata calls)."""
    from hubtide.session import path_exists
    return [p for p in paths if path_exists(spark, p)]


def check_hours(start: int, end: int) -> None:
    """Reject an hour range that is reversed or outside 0-23."""
    if not (0 <= int(start) <= 23 and 0 <= int(end) <= 23):
        raise ValueError(f"hours must lie in 0-23, got {start}..{end}")
    if int(end) < int(start):
        raise ValueError(f"hour range is reversed: {start}..{end}")


def scan_hours(spark: SparkSession, lake: str, day, start: int = 0,
               end: int = 23, with_file: bool = False) -> DataFrame:
    """Events of the day's files whose hour lies in ``start..end``.

    Hours compare as integers.  Only the selected files are read; the day's
    folder must exist.
    """
    check_hours(start, end)
    folder = day_folder(lake, day)
    from hubtide.session import path_exists
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"[PATH_NOT_FOUND] {folder}")
    files = existing_paths(spark, (hour_file(lake, day, h)
                                   for h in range(int(start), int(end) + 1)))
    keep = ["lake_file", "source_day", "source_hour"] if with_file else []
    if not files:
        return parse_lines(scan_lines(spark, folder), keep).where(F.lit(False)) \
            .select(*keep, *EVENT_COLUMNS, "corrupt")
    return parse_lines(scan_lines(spark, files), keep).select(
        *keep, *EVENT_COLUMNS, "corrupt")


def day_range(first, last) -> list[dt.date]:
    """Inclusive list of days; a reversed range is an error."""
    first = dt.date.fromisoformat(_day_text(first))
    last = dt.date.fromisoformat(_day_text(last))
    if last < first:
        raise ValueError(f"day range is reversed: {first}..{last}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def scan_days(spark: SparkSession, lake: str, days: Iterable,
              with_file: bool = True) -> DataFrame | None:
    """Events of the folders of several days in one scan; days without a
    folder are skipped.  Returns None when no folder exists."""
    folders = existing_paths(spark, (day_folder(lake, d) for d in days))
    if not folders:
        return None
    keep = ["lake_file", "source_day", "source_hour"] if with_file else []
    return parse_lines(scan_lines(spark, folders), keep).select(
        *keep, *EVENT_COLUMNS, "corrupt")
