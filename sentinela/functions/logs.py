"""Access-log line grammar as Spark column expressions.

A line is valid when, from its start, it has: three non-blank fields; a
bracketed timestamp (letters, digits, ``_``, ``:`` or ``/``, one whitespace,
a signed four-digit offset); a double-quoted request of exactly three
non-blank parts; a three-digit status; and a run of digits (the response
size), all separated by single spaces.  Anything after the size digits is
ignored (so Combined Log Format lines pass and ``12ab`` reads as 12), and a
size that does not fit in a signed 64-bit integer makes the line invalid.
The common ``-`` size is therefore rejected.

Whitespace means space, tab, LF, CR, FF and VT, spelled out because the JVM
and other regex engines disagree on ``\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NB = "[^ \\t\\n\\r\\f\\x0B]+"  # a non-blank field
_WS = "[ \\t\\n\\r\\f\\x0B]"

# Groups: 1 ip, 2 identd, 3 user, 4 timestamp, 5 method, 6 endpoint,
# 7 protocol, 8 status, 9 size.
LOG_PATTERN = (
    f"^({_NB}) ({_NB}) ({_NB}) "
    f"\\[([A-Za-z0-9_:/]+{_WS}[+\\-][0-9]{{4}})\\] "
    f'"({_NB}) ({_NB}) ({_NB})" '
    "([0-9]{3}) ([0-9]+)"
)

# Output column names of a parsed line, in grammar order.
LOG_FIELDS = [
    "ip_address",
    "client_identd",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
]

# The timestamp group is the only one that may contain whitespace, so the
# rewrite puts it last and a limited split on single spaces recovers it whole.
_REWRITE = "$1 $2 $3 $5 $6 $7 $8 $9 $4"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_grammar(value: Column | str) -> Column:
    """True when the line matches the grammar (size range not yet checked)."""
    return F.coalesce(_col(value).rlike(LOG_PATTERN), F.lit(False))


def parsed_line(value: Column | str) -> Column:
    """Struct of ``valid`` plus the nine typed fields.

    Two regex passes per line: one ``rlike`` and one rewrite of the matched
    prefix into space-separated groups, instead of one extraction per field.
    The fields are only meaningful where ``valid`` is true; readers filter on
    it first.
    """
    v = _col(value)
    ok = matches_grammar(v)
    parts = F.split(F.regexp_replace(v, "(?s)" + LOG_PATTERN + ".*", _REWRITE), " ", 9)
    # get() is NULL past the end of the split of an invalid line; try_cast
    # gives NULL past 9223372036854775807, and leading zeros are fine.
    size = F.get(parts, 7).try_cast("bigint")
    return F.struct(
        (ok & size.isNotNull()).alias("valid"),
        F.get(parts, 0).alias("ip_address"),
        F.get(parts, 1).alias("client_identd"),
        F.get(parts, 2).alias("user_id"),
        F.get(parts, 8).alias("date_time"),
        F.get(parts, 3).alias("method"),
        F.get(parts, 4).alias("endpoint"),
        F.get(parts, 5).alias("protocol"),
        F.get(parts, 6).try_cast("int").alias("response_code"),
        size.alias("content_size"),
    )


def after_size(value: Column | str) -> Column:
    """What follows the size of a valid line: referrer and agent, as a rule."""
    return F.regexp_replace(_col(value), LOG_PATTERN, "")


# Prefixes of the grammar, each extending the previous one, with the reason
# a line is rejected when it matches one prefix but not the next.
_STEPS = [
    ("leading_whitespace", f"^[^ \\t\\n\\r\\f\\x0B]"),
    ("fields", f"^{_NB} {_NB} {_NB} "),
    ("timestamp", f"^{_NB} {_NB} {_NB} \\[[A-Za-z0-9_:/]+{_WS}[+\\-][0-9]{{4}}\\] "),
    ("request", f'^{_NB} {_NB} {_NB} \\[[A-Za-z0-9_:/]+{_WS}[+\\-][0-9]{{4}}\\] "{_NB} {_NB} {_NB}" '),
    ("status", f'^{_NB} {_NB} {_NB} \\[[A-Za-z0-9_:/]+{_WS}[+\\-][0-9]{{4}}\\] "{_NB} {_NB} {_NB}" [0-9]{{3}} '),
    ("size", LOG_PATTERN),
]
REJECT_REASONS = ["empty", *[name for name, _ in _STEPS], "size_overflow"]


def reject_reason(value: Column | str) -> Column:
    """Why a line breaks the grammar: the first rule it fails, in line order
    (``empty``, ``leading_whitespace``, ``fields``, ``timestamp``,
    ``request``, ``status``, ``size``, ``size_overflow``); NULL for a valid
    line."""
    v = _col(value)
    reason = F.when(F.coalesce(v, F.lit("")) == "", F.lit("empty"))
    for name, pattern in _STEPS:
        reason = reason.when(~v.rlike(pattern), F.lit(name))
    return reason.when(~parsed_line(v).getField("valid"), F.lit("size_overflow"))


def event_time(date_time: Column | str) -> Column:
    """The log timestamp (``dd/MMM/yyyy:HH:mm:ss`` plus numeric offset) as a
    UTC instant; NULL when it is not a real date."""
    normalized = F.regexp_replace(_col(date_time), _WS, " ")
    return F.try_to_timestamp(normalized, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
