"""Column expressions: derived activity fields, payload access, UTC time
helpers and lake file-name parsing.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from hubtide.functions.columns import (count_commits, org_exists, payload_map,
                                       payload_size, payload_value, repo_id,
                                       repo_name, repo_owner, user_name)
from hubtide.functions.lake import file_order, source_day_of, source_hour_of
from hubtide.functions.time import (event_day, event_weekday, parse_instant,
                                    utc_date, utc_hour, utc_hour_start,
                                    utc_week_start)

__all__ = [
    "count_commits", "org_exists", "payload_map", "payload_size",
    "payload_value", "repo_id", "repo_name", "repo_owner", "user_name",
    "file_order", "source_day_of", "source_hour_of", "event_day",
    "event_weekday", "parse_instant", "utc_date", "utc_hour",
    "utc_hour_start", "utc_week_start",
]
