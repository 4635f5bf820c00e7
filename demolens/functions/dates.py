"""Calendar helpers.  Every timestamp is read as a UTC instant whatever the
session time zone is: days and months are taken from epoch microseconds."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def period_of(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp: the monthly period it belongs to."""
    return F.trunc(utc_day(ts), "month")


def day_start_micros(day: str | Column) -> Column:
    """Epoch microseconds of 00:00 UTC on a date."""
    return F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY)


def month_end_micros(period: str | Column) -> Column:
    """Epoch microseconds of the first instant after a period's month."""
    return day_start_micros(F.add_months(_col(period), 1))


def as_period(period: str | dt.date) -> dt.date:
    """A period given as a date or ``YYYY-MM-DD`` text, moved to its month's first day."""
    if isinstance(period, str):
        period = dt.date.fromisoformat(period)
    return period.replace(day=1)


def period_bounds(period: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants bounding a month: [first instant, first instant of the next)."""
    p = as_period(period)
    nxt = dt.date(p.year + (p.month == 12), p.month % 12 + 1, 1)
    utc = dt.timezone.utc
    return (
        dt.datetime(p.year, p.month, 1, tzinfo=utc),
        dt.datetime(nxt.year, nxt.month, 1, tzinfo=utc),
    )


def report_file_for_period(period: str | dt.date) -> str:
    """Name of the validator's report for a month: ``acc_check_YYMMDD.tsv``,
    YYMMDD the month's last day."""
    p = as_period(period)
    last = calendar.monthrange(p.year, p.month)[1]
    return f"acc_check_{p:%y%m}{last:02d}.tsv"


def report_tag(period: str | dt.date) -> str:
    """The YYMMDD date that names a month's segments (its last day)."""
    return report_file_for_period(period)[len("acc_check_"):-len(".tsv")]


def report_period(file_name: str | Column) -> Column:
    """Period (first day of the month) of a report file named ``acc_check_YYMMDD.tsv``."""
    digits = F.regexp_extract(_col(file_name), r"([0-9]{6})\.tsv$", 1)
    return F.trunc(F.try_to_date(F.concat(F.lit("20"), digits), "yyyyMMdd"), "month")


def period_of_report_file(file_name: str) -> dt.date:
    """Period (first day of the month) named by a report file ``acc_check_YYMMDD.tsv``."""
    digits = file_name[len("acc_check_"):len("acc_check_") + 6]
    return dt.date(2000 + int(digits[:2]), int(digits[2:4]), 1)
