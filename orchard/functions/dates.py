"""Date and time expressions.

Timestamps in the retail and trip feeds are ``timestamp_ntz`` wall-clock
values. The helpers here never pass them through the session time zone, so
results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Zone-less epoch used to turn whole seconds back into wall-clock values.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock time. A Python datetime
    goes through its text form, so neither the Python process's time zone
    nor the session's shifts it (``F.lit`` of a datetime would read it as
    local time and make a zone-adjusted timestamp)."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def as_date_literal(value: date | str) -> Column:
    """A ``DATE`` literal from a ``date`` or ISO text."""
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 read as wall clock."""
    return F.unix_timestamp(_col(ts))


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Whole seconds since the epoch back to a ``timestamp_ntz`` value."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(EPOCH_NTZ))


def nearest_time_bucket(ts: ColumnOrName, seconds: int = 300) -> Column:
    """The nearest multiple of ``seconds`` (halves away from zero), as a
    ``timestamp_ntz``. Unlike ``window`` it rounds rather than floors, so
    with 300 seconds 00:02:29 goes to 00:00:00 and 00:02:30 to 00:05:00."""
    mark = F.round(epoch_seconds(ts) / F.lit(seconds)).cast("long")
    return from_epoch_seconds(mark * F.lit(seconds))


def hours_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Difference of whole epoch seconds divided by 3600, as a double."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(3600.0)


# The form of the texts that a date pattern can read, letter by letter.
_DATE_FORMS = {"yyyy": "[0-9]{4}", "yy": "[0-9]{2}", "MMM": "[A-Za-z]{3}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_dates(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Text in any of several date patterns to a date, null if none fits or
    the day does not exist. Patterns are made of yyyy, yy (2000 to 2099), MMM
    (English), MM and dd with separators; each reads only texts of its form,
    so their order does not matter unless two have the same form."""
    value = _col(text)
    form = lambda p: re.sub("yyyy|yy|MMM|MM|dd", lambda m: _DATE_FORMS[m[0]], p)
    return F.coalesce(*[F.when(value.rlike(rf"^{form(p)}\z"), F.try_to_date(value, p)) for p in patterns])


def within_last_days(c: ColumnOrName, n: int, as_of: date | str) -> Column:
    """``date(c) >= as_of - (n + 1)``; always true when ``n <= 0``."""
    if n <= 0:
        return F.lit(True)
    return F.to_date(_col(c)) >= F.date_sub(as_date_literal(as_of), n + 1)
