"""Time text of access logs to instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.functions.columns import col

# Apache's %t: day/English month/year:hour:minute:second and a +hhmm offset.
APACHE_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
_APACHE_TIME_SHAPE = r"^\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\z"
_EPOCH_SHAPE = r"^[0-9]+\z"
# The last second of the year 9999, where timestamps end.
LAST_EPOCH_SECOND = 253402300799


def event_time(text: str | Column) -> Column:
    """The instant written by ``text``, offset applied; epoch seconds as a fallback.

    Anything else, or NULL, gives NULL; no value makes the job fail.
    """
    t = col(text)
    apache = F.when(t.rlike(_APACHE_TIME_SHAPE),
                    F.try_to_timestamp(t, F.lit(APACHE_TIME_PATTERN)))
    seconds = F.when(t.rlike(_EPOCH_SHAPE), t.try_cast("long"))
    epoch = F.when(seconds <= LAST_EPOCH_SECOND, F.timestamp_seconds(seconds))
    return F.coalesce(apache, epoch)


def local_date(ts: str | Column, offset: str = "+09:00") -> Column:
    """Calendar date of an instant at a fixed UTC offset (the site's calendar).

    Like :func:`truncated`, it counts seconds since 1970, so the session's time zone has no say.
    """
    hours, minutes = offset[1:].split(":")
    east = (int(hours) * 3600 + int(minutes) * 60) * (-1 if offset[0] == "-" else 1)
    seconds = F.unix_seconds(col(ts)) + F.lit(east)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def truncated(ts: str | Column, seconds: int) -> Column:
    """The start of the UTC hour, minute or other step of ``seconds`` in which an instant lies."""
    whole = F.unix_seconds(col(ts))
    return F.timestamp_seconds(whole - F.pmod(whole, F.lit(seconds)))


# Reference SQL (DuckDB) for the same reading of time text: the Apache
# form with its offset, or epoch seconds.
EVENT_TIME_SQL = """
CASE WHEN regexp_full_match({col}, '\\d{{2}}/[A-Z][a-z]{{2}}/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}}')
     THEN try_strptime({col}, '%d/%b/%Y:%H:%M:%S %z')::TIMESTAMPTZ AT TIME ZONE 'UTC'
     WHEN regexp_full_match({col}, '[0-9]+') AND TRY_CAST({col} AS BIGINT) <= 253402300799
     THEN to_timestamp(TRY_CAST({col} AS BIGINT)) AT TIME ZONE 'UTC'
END
"""


def event_time_sql(column: str) -> str:
    return EVENT_TIME_SQL.format(col=column)
