"""Calendar parts of a date: ISO week and weekday, Indonesian names, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names in Indonesian, January to December.
MONTH_NAMES_ID = (
    "Januari", "Februari", "Maret", "April", "Mei", "Juni", "Juli", "Agustus",
    "September", "Oktober", "November", "Desember",
)

# Weekday names in Indonesian, Monday (ISO day 1) to Sunday (ISO day 7).
DAY_NAMES_ID = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")


def date_id(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def month_name(month: Column, names: tuple[str, ...] = MONTH_NAMES_ID) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), month.cast("int"))


def day_name(iso_day: Column, names: tuple[str, ...] = DAY_NAMES_ID) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), iso_day.cast("int"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Monday of the date's ISO week."""
    return F.date_trunc("week", d).cast("date")
