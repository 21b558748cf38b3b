"""Derived activity fields.

Each function takes the nested column (or the event's payload map) and
returns a Column.  They are safe under ANSI mode: indexing and casts use the
``get`` / ``try_cast`` forms, so bad input yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hubtide.schema import PAYLOAD


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_name(actor="actor") -> Column:
    """The actor's ``login`` (never ``display_login``); NULL without actor."""
    return _col(actor).getField("login")


def repo_id(repo="repo") -> Column:
    """The repository's 64-bit id; NULL without repository."""
    return _col(repo).getField("id").cast("bigint")


def repo_name(repo="repo") -> Column:
    """Second ``/``-separated part of the full name.

    ``a/b`` and ``a/b/c`` give ``b``, ``a/`` gives ``''`` and a name without
    a slash gives NULL.  The owner is dropped, so names can collide.
    """
    return F.get(F.split(_col(repo).getField("name"), "/"), 1)


def repo_owner(repo="repo") -> Column:
    """First ``/``-separated part of the full name; NULL without a slash."""
    name = _col(repo).getField("name")
    return F.when(name.contains("/"), F.split(name, "/").getItem(0))


def org_exists(org="org") -> Column:
    """True when the organisation struct is present, even if empty."""
    return _col(org).isNotNull()


def payload_map(payload="payload") -> Column:
    """Parse a payload held as JSON text into a string-to-text map.

    Values keep their JSON text (strings unquoted, objects as JSON); a
    payload that is not a JSON object gives NULL.
    """
    return F.from_json(_col(payload), PAYLOAD)


def payload_value(key: str, payload="payload") -> Column:
    """Top-level payload entry ``key`` as text; NULL when absent."""
    return F.try_element_at(_col(payload), F.lit(key))


def payload_size(payload="payload") -> Column:
    """The payload ``size`` as a whole number.

    Accepts a JSON integer or text holding only an optional sign and digits;
    anything else (fractions, words, a missing key) is NULL.
    """
    raw = payload_value("size", payload)
    return F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("bigint"))


def count_commits(payload="payload") -> Column:
    """Commits an event pushed: ``size`` when at least 1, otherwise 0.

    Applies to every event type and is never NULL.
    """
    size = payload_size(payload)
    return F.when(size >= 1, size).otherwise(F.lit(0).cast("bigint"))
