"""Parsing of hourly lake file names ``.../data/YYYY-MM-DD/YYYY-MM-DD-H.json.gz``.

Hours are not zero-padded, so file order must compare the hour as an
integer (hour 2 comes before hour 10).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pattern of an hourly file's object name within the lake.
HOURLY_FILE = r"(?:^|/)data/(\d{4}-\d{2}-\d{2})/(\d{4}-\d{2}-\d{2})-(\d|1\d|2[0-3])\.json\.gz$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_hourly_file(name) -> Column:
    """Whether a name is a well-formed hourly file whose folder day matches
    its file-name day and whose hour lies in 0-23."""
    name = _col(name)
    folder = F.regexp_extract(name, HOURLY_FILE, 1)
    stem = F.regexp_extract(name, HOURLY_FILE, 2)
    hour = F.regexp_extract(name, HOURLY_FILE, 3)
    return (name.startswith("data/") & name.rlike(HOURLY_FILE) & (folder == stem)
            & (hour.try_cast("int").between(0, 23))
            & folder.try_cast("date").isNotNull())


#: Pattern of a landed file: ``.../source_day=D/source_hour=H/part-...``.
LANDED_FILE = r"source_day=(\d{4}-\d{2}-\d{2})/source_hour=(\d{1,2})/[^/]+$"


def source_day_of(name) -> Column:
    """Lake day of a file, from its folder name (either lake layout)."""
    day = F.regexp_extract(_col(name), HOURLY_FILE, 1)
    landed = F.regexp_extract(_col(name), LANDED_FILE, 1)
    return (F.when(day != "", day.try_cast("date"))
            .when(landed != "", landed.try_cast("date")))


def source_hour_of(name) -> Column:
    """Hour of a file, from its name, as an integer (either lake layout)."""
    hour = F.regexp_extract(_col(name), HOURLY_FILE, 3)
    landed = F.regexp_extract(_col(name), LANDED_FILE, 2)
    return (F.when(hour != "", hour.try_cast("int"))
            .when(landed != "", landed.try_cast("int")))


def file_hour_start(name) -> Column:
    """Start of the UTC hour a file covers."""
    day = source_day_of(name)
    return F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * 86400
        + source_hour_of(name).cast("bigint") * 3600)


def file_order(name) -> Column:
    """Sortable position of a file: (day, hour as integer, name)."""
    return F.struct(source_day_of(name).alias("day"),
                    source_hour_of(name).alias("hour"),
                    _col(name).alias("name"))
