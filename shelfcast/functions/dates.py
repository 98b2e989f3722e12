"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# day.month.year with one- or two-digit day and month and a four-digit year: 7.4.2025, 07.04.2025
DOTTED_DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; malformed text raises under ANSI mode."""
    return F.to_date(_col(c), "yyyy-MM-dd")


def parse_dotted_date(c) -> Column:
    """``d.M.yyyy`` text to a date, null when it does not parse or names no real day."""
    text = _col(c)
    return F.when(text.rlike(DOTTED_DATE_PATTERN), F.try_to_date(text, "d.M.yyyy"))


def format_iso_date(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def month_label(c) -> Column:
    """``yyyy-MM`` label of the date's month."""
    return F.date_format(_col(c), "yyyy-MM")


def day_of_week(c) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(c))


def calendar_features(df: DataFrame, date_col: str = "date", with_day: bool = False) -> DataFrame:
    """Add ``year``, ``month``, optionally ``day``, and ``day_of_week`` (Monday = 0)."""
    d = F.col(date_col)
    cols = {"year": F.year(d), "month": F.month(d)}
    if with_day:
        cols["day"] = F.dayofmonth(d)
    cols["day_of_week"] = day_of_week(d)
    return df.withColumns(cols)
