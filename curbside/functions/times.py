"""Column expressions for wall-clock timestamps, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert a wall-clock timestamp to an
instant, which shifts values in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_sub,
    lit,
    sequence,
    timestamp_seconds,
    trunc,
)

from curbside.periods import Period


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def within(time: Column, period: Period) -> Column:
    """Check whether a wall-clock timestamp or date is in ``period``.

    Unlike ``year(time) = ...``, a range filter allows Parquet pushdown and partition pruning.
    """
    return (time >= lit(period.start.isoformat())) & (
        time < lit(period.end.isoformat())
    )


def day_of(time: Column | str) -> Column:
    return (col(time) if isinstance(time, str) else time).cast("date")


def month_of(time: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than :func:`month_label`."""
    return trunc(day_of(time), "month")


def month_label(time: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(day_of(time), "yyyy-MM")


def days_in(period: Period) -> Column:
    """Return an array of all dates in ``period``."""
    return sequence(
        day_of(midnight(period.start)), date_sub(day_of(midnight(period.end)), 1)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock duration from ``start`` to ``end`` in whole seconds."""
    return (end - start).cast("long")


def as_utc_instant(time: Column) -> Column:
    """Convert the wall-clock ``time`` to an instant, interpreting it as UTC."""
    return timestamp_seconds((time - midnight(date(1970, 1, 1))).cast("decimal(18,6)"))
