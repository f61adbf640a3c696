"""Parsing raw transaction time text into UTC instants.

Accepted text is an ISO-8601 date ``YYYY-MM-DD`` (midnight) or date-time
``YYYY-MM-DD[T| ]HH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]``.  No zone means UTC.
Everything else (day-first dates, impossible dates, words, blanks, junk of
any length) becomes NULL; nothing raises, even under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: date, optional time with optional fraction and zone.
ISO_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\z"
)


def parse_event_time(text: Column | str) -> Column:
    """UTC instant of ``text`` (TimestampType, microseconds), NULL if unreadable.

    The text is first checked against the accepted layout.  A missing time or
    zone is then filled in, so that the cast doesn't depend on the session's
    time zone; impossible calendar values such as February 30 or hour 24 give
    NULL.  One check and one cast per row keep this cheap for long histories.
    """
    c = F.col(text) if isinstance(text, str) else text
    has_zone = c.endswith("Z") | F.substring(c, -6, 1).isin("+", "-")
    whole = (
        F.when(F.length(c) == 10, F.concat(c, F.lit("T00:00:00Z")))
        .when(has_zone, c)
        .otherwise(F.concat(c, F.lit("Z")))
    )
    return F.when(c.rlike(ISO_TIME_PATTERN), whole.try_cast("timestamp"))
