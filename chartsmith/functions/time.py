"""Time helpers that do not depend on the session time zone.

``TIMESTAMP`` values are instants; the jobs define calendar dates and hours in UTC.
Computing them from epoch microseconds keeps the result the same whatever
``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (``TIMESTAMP``)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour, as a ``TIMESTAMP``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as ``TIMESTAMP_NTZ`` with microseconds."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))
    micros_of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = (micros_of_day % (60 * MICROS_PER_SECOND)).cast("decimal(18,0)") / MICROS_PER_SECOND
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (micros_of_day / MICROS_PER_HOUR).cast("int"),
        ((micros_of_day % MICROS_PER_HOUR) / (60 * MICROS_PER_SECOND)).cast("int"),
        seconds.cast("decimal(8,6)"))


def ntz_epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ`` wall-clock value."""
    seconds = F.extract(F.lit("SECOND"), ts)
    return (F.unix_date(F.to_date(ts)).cast("bigint") * MICROS_PER_DAY
            + F.hour(ts).cast("bigint") * MICROS_PER_HOUR
            + F.minute(ts).cast("bigint") * 60 * MICROS_PER_SECOND
            + (seconds * MICROS_PER_SECOND).cast("bigint"))


def load_timestamp(run_ts) -> Column:
    """The run's clock reading, as one ``TIMESTAMP_NTZ`` literal with microseconds.

    The caller reads the clock once (in UTC) and every row of the run gets the same
    value, so a snapshot never straddles two stamps.
    """
    return F.lit(run_ts.replace(tzinfo=None)).cast("timestamp_ntz")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (instants), rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND).cast("bigint")
