"""Time helpers that do not depend on the session time zone.

Every instant in the data is UTC.  Calendar days, hours and ten-minute
windows are computed from epoch seconds, so results are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The instant the reports are computed for unless a caller passes another one.
AS_OF = datetime(2024, 1, 31, 12, 0, 0, tzinfo=timezone.utc)

SECONDS_PER_DAY = 86_400


def to_utc_datetime(value) -> datetime:
    """Accept a datetime (naive means UTC) or an ISO-like text."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = str(value).strip().replace("T", " ").rstrip("Z")
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def instant(value) -> Column:
    """A timestamp literal for an instant given as datetime or text (UTC)."""
    return F.lit(to_utc_datetime(value))


def epoch_seconds(col) -> Column:
    return F.unix_seconds(F.col(col) if isinstance(col, str) else col)


def utc_date(col) -> Column:
    """The UTC calendar date of a timestamp."""
    secs = epoch_seconds(col)
    return F.date_from_unix_date(((secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))


def utc_floor(col, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch."""
    secs = epoch_seconds(col)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def whole_seconds(col) -> Column:
    """Cut a timestamp to whole seconds (toward the past)."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1_000_000)))


def calendar_days_between(start, end) -> Column:
    """Number of UTC midnights between two instants (end date minus start date)."""
    return F.datediff(utc_date(end), utc_date(start))


def days_before(as_of, days: int) -> Column:
    """``as_of`` minus ``days`` times 24 hours."""
    return instant(as_of) - F.make_dt_interval(F.lit(days))


def parse_utc_stamp(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional fraction as UTC, cut to whole seconds.

    Anything else (for example ``0.000000`` for a group never scrubbed) is null.
    """
    t = F.col(text) if isinstance(text, str) else text
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$")
    head = F.substring_index(t, ".", 1)
    parsed = F.try_to_timestamp(F.concat(head, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(ok, parsed)
