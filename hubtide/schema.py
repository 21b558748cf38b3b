"""Fixed schemas of the event lines and of the flat activity table.

The event schema is always applied on read, never inferred: inference costs
a full extra pass over the lake and would drift with the data.  The three
nested ids are 64-bit, because repository ids already exceed 32 bits.
``created_at`` is declared as text at parse time and converted by
:func:`hubtide.functions.time.parse_instant`, so that only strict ISO-8601
instants are accepted and an unreadable value is flagged as corrupt.
"""

from pyspark.sql import types as T

ACTOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("display_login", T.StringType()),
    T.StructField("gravatar_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("avatar_url", T.StringType()),
])

REPO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])

ORG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("gravatar_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("avatar_url", T.StringType()),
])

PAYLOAD = T.MapType(T.StringType(), T.StringType())

#: Columns of a parsed event, in order.
EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", ACTOR),
    T.StructField("repo", REPO),
    T.StructField("payload", PAYLOAD),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("org", ORG),
])

#: Name of the parser's corrupt-record column inside the parse schema.
CORRUPT_FIELD = "_corrupt_record"

#: Schema handed to the JSON parser: created_at as raw text, plus the
#: corrupt-record column the parser fills when a line is not readable.
PARSE_SCHEMA = T.StructType(
    [f if f.name != "created_at" else T.StructField("created_at", T.StringType())
     for f in EVENT_SCHEMA.fields]
    + [T.StructField(CORRUPT_FIELD, T.StringType())])

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

#: The nine flat activity columns, in order.
FLAT_COLUMNS = ["id", "type", "public", "created_at", "user_name", "repo_id",
                "repo_name", "org_exists", "count_commits"]

#: The stored activity table: flat columns plus its two partition columns.
ACTIVITY_COLUMNS = FLAT_COLUMNS + ["event_date", "source_day"]

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("org_exists", T.BooleanType()),
    T.StructField("count_commits", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("source_day", T.DateType()),
])

#: Partition layout of the activity table.  The lake day comes first so a
#: reload can replace every partition of one source day with a single
#: static-partition overwrite; event_date below it still prunes reads.
PARTITION_COLUMNS = ["source_day", "event_date"]

#: Top-level keys the event schema declares.
DECLARED_KEYS = EVENT_COLUMNS
