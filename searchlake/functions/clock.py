"""Run clock values.

The job's clock is always passed in.  ``now`` is the Tokyo wall-clock time of
the run, zoneless and whole seconds, the form the fact and progress tables
store.  Literals are built from text, so neither the Python process nor the
Spark session time zone can shift them.
"""

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKYO = ZoneInfo("Asia/Tokyo")

# Minutes of recent progress history the start-of-run cleanup leaves alone.
RETENTION_MINUTES = 90


def tokyo_wall_clock(now) -> dt.datetime:
    """Tokyo wall-clock time of ``now``, zoneless, truncated to seconds.

    An aware datetime is an instant and is converted; a naive one is taken
    as Tokyo wall-clock time already; text is parsed with ``fromisoformat``.
    """
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is not None:
        now = now.astimezone(TOKYO).replace(tzinfo=None)
    return now.replace(microsecond=0)


def to_date(value) -> dt.date:
    """A date from a ``date``, a ``datetime`` or 'YYYY-MM-DD' text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding exactly ``value``'s wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(to_date(value).isoformat()).cast("date")


def cleanup_threshold(now) -> dt.datetime:
    """``now`` minus the retention period, as Tokyo wall-clock time."""
    return tokyo_wall_clock(now) - dt.timedelta(minutes=RETENTION_MINUTES)


def tokyo_instant_micros(ntz: Column) -> Column:
    """Epoch microseconds of a zoneless Tokyo wall-clock value."""
    utc = F.convert_timezone(F.lit("Asia/Tokyo"), F.lit("UTC"), ntz)
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc)
