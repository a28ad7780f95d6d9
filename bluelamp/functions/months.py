"""Month arithmetic on ``yyyy-MM`` text and on dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FORMAT = "yyyy-MM"
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}$"


def snapshot_label(as_of: dt.date | dt.datetime | str) -> str:
    """The run's own month as ``yyyy-MM``: the folder a statistics snapshot is published under."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    return f"{as_of.year:04d}-{as_of.month:02d}"


def reporting_month(as_of: Column, lag: int = 2, month: Column | None = None) -> Column:
    """The calendar month ``lag`` months before ``as_of``'s month (the day of month plays no part),
    unless an explicit ``month`` is given."""
    default = F.date_format(F.add_months(F.trunc(F.to_date(as_of), "MM"), -lag), MONTH_FORMAT)
    return default if month is None else F.coalesce(month, default)


def month_index(month: Column) -> Column:
    """``yyyy-MM`` text as a running month number (year * 12 + month - 1); null if not such text."""
    ok = month.rlike(MONTH_PATTERN)
    year = F.substring(month, 1, 4).try_cast("int")
    mon = F.substring(month, 6, 2).try_cast("int")
    return F.when(ok, year * 12 + mon - 1)


def months_between_text(start: Column, end: Column) -> Column:
    """Calendar months from ``start`` to ``end`` (both ``yyyy-MM``); negative when ``end`` is earlier."""
    return month_index(end) - month_index(start)


def month_start_sequence(first: Column, last: Column) -> Column:
    """Array of the first days of every month from ``first`` to ``last`` (``yyyy-MM``) inclusive."""
    start = F.to_date(F.concat(first, F.lit("-01")))
    end = F.to_date(F.concat(last, F.lit("-01")))
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def month_sequence(first: Column, last: Column) -> Column:
    """Array of every ``yyyy-MM`` from ``first`` to ``last`` inclusive (empty when ``last`` < ``first``)."""
    start = F.to_date(F.concat(first, F.lit("-01")))
    end = F.to_date(F.concat(last, F.lit("-01")))
    dates = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    return F.transform(dates, lambda d: F.date_format(d, MONTH_FORMAT))
