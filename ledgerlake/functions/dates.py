"""Date helpers: report range bounds, snapshot names and the catalogue in force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound_day(text) -> Column:
    """Calendar date from the first ten characters (``YYYY-MM-DD``) of a bound."""
    t = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")


def normalize_bound(value) -> dt.date | None:
    """Python-side bound: keep only the calendar date of ``YYYY-MM-DD...`` text.

    Text that does not begin with such a date is an error: ignoring it would
    silently remove the filter.
    """
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.datetime.strptime(str(value)[:10], "%Y-%m-%d").date()
    except ValueError:
        raise ValueError(f"not a date of the form YYYY-MM-DD: {value!r}") from None


def snapshot_name(table_name: str, run_date: dt.date) -> str:
    """Dated lake name of one table: ``<table>/<MM-DD-YY>-<table>.csv``."""
    return f"{table_name}/{run_date.strftime('%m-%d-%y')}-{table_name}.csv"


def snapshot_name_col(table_name: Column, run_date: Column) -> Column:
    """Column form of :func:`snapshot_name`."""
    return F.format_string("%s/%s-%s.csv", table_name, F.date_format(run_date, "MM-dd-yy"), table_name)


def catalogue_in_force(day: Column, file_dates: list[dt.date]) -> Column:
    """The greatest catalogue file date not after ``day`` (null if none).

    ``file_dates`` is the list of catalogue file days, one per file; it is
    metadata whose size is the number of files, not rows.  The lookup is a
    JVM-side array expression, so attaching the catalogue in force to every
    transaction needs no join and no shuffle.
    """
    if not file_dates:
        return F.lit(None).cast("date")
    dates = F.array(*[F.lit(d) for d in sorted(set(file_dates))])
    return F.array_max(F.filter(dates, lambda d: d <= day))
