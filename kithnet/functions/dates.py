"""Ages from birth-date text, and UTC periods that ignore the session's time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def birth_year(birth_date: str) -> Column:
    """The third slash-separated piece if it is one to nine ASCII digits, otherwise null.

    Dates are typed by hand in either day-month order, so the other pieces aren't checked.
    """
    year = rf"regexp_extract({birth_date}, r'\A[^/]*/[^/]*/([0-9]{{1,9}})(?:/|\z)')"
    return F.expr(f"try_cast({year} AS bigint)")


def age(birth_date: str, as_of_year: int | None = None) -> Column:
    """``as_of_year``, by default the current year, minus the birth year. It may be negative."""
    return F.lit(date.today().year if as_of_year is None else as_of_year) - birth_year(
        birth_date
    )


def age_band(years: str) -> Column:
    """The multiple of ten at or below an age, so -11 gives -20."""
    return F.expr(f"{years} - pmod({years}, 10)")


def to_micros(length: timedelta) -> int:
    """A duration in microseconds, the resolution of timestamps."""
    return length // timedelta(microseconds=1)


def period_number(time: str, length: timedelta) -> Column:
    """The number of the period that holds ``time``, counting periods from the Unix epoch."""
    return F.expr(f"{_period_start_micros_sql(time, length)} div {to_micros(length)}")


def period_start(time: str, length: timedelta) -> Column:
    """The start of the period that holds ``time``, such as its UTC clock hour."""
    return F.expr(f"timestamp_micros({_period_start_micros_sql(time, length)})")


def utc_month(time: str) -> Column:
    """The first day of the UTC calendar month that holds ``time``."""
    day = period_number(time, timedelta(days=1)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def _period_start_micros_sql(time: str, length: timedelta) -> str:
    return f"(unix_micros({time}) - pmod(unix_micros({time}), {to_micros(length)}))"
