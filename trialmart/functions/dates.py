"""Date parsing and calendar expressions.

Registry dates arrive as text: full dates, year-month dates, and dirty variants (year
only, impossible days, padding, slashes). Two parsing rules are used, matching how the
registry's staging layer has always typed them:

* ``parse_partial_date`` for start and completion dates: a 7-character year-month text
  is completed with ``-01``; the result must then be a real ``year-month-day`` date with
  ``-`` separators, surrounding white space ignored. Anything else is NULL.
* ``safe_date`` for submission and posting dates: a full ``year-month-day`` date whose
  separators are all ``-``, ``/``, ``\\`` or a space, optionally followed by a time of day;
  partial dates and impossible days are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"
_PLAIN_DATE = r"^\d{4}-\d{2}-\d{2}$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and line breaks too)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def _parsed(text: Column, other_forms: Column) -> Column:
    """Plain ``yyyy-mm-dd`` text by a cast, which takes a fraction of the time of ``other_forms``."""
    return F.when(text.rlike(_PLAIN_DATE), text.try_cast("date")).otherwise(other_forms)


def parse_partial_date(text: Column) -> Column:
    """Year-month-day or year-month text -> DATE; NULL when it does not parse."""
    completed = F.when(F.length(text) == 7, F.concat(text, F.lit("-01"))).otherwise(text)
    cleaned = strip_space(completed)
    return _parsed(text, F.when(cleaned.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"),
                                F.try_to_date(cleaned, "yyyy-M-d")))


_FULL_DATE = r"^(\d{4})([-/\\ ])(\d{1,2})\2(\d{1,2})(?:[T ]\d.*)?$"


def safe_date(text: Column) -> Column:
    """Full date text -> DATE; NULL for partial, impossible or unknown forms."""
    cleaned = strip_space(text)
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(cleaned, _FULL_DATE, 1),
        F.regexp_extract(cleaned, _FULL_DATE, 3),
        F.regexp_extract(cleaned, _FULL_DATE, 4),
    )
    return _parsed(text, F.when(cleaned.rlike(_FULL_DATE), F.try_to_date(ymd, "yyyy-M-d")))


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end`` as BIGINT; NULL if either is NULL."""
    return F.datediff(end, start).cast("long")


def iso_week_year(day: Column) -> Column:
    """ISO 8601 week-numbering year (the year that owns the day's Monday-to-Sunday week)."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def calendar_columns(day: Column) -> list[Column]:
    """The 28 attributes of one calendar day, in dimension order."""
    week_start = F.trunc(day, "week")
    quarter_start = F.trunc(day, "quarter")
    quarter = F.quarter(day)
    return [
        day.alias("the_date"),
        F.date_format(day, "yyyyMMdd").alias("date_key"),
        F.dayofyear(day).alias("day_of_year"),
        (iso_week_year(day) * 100 + F.weekofyear(day)).cast("int").alias("week_key"),
        F.weekofyear(day).alias("week_of_year"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        (F.weekday(day) + 1).alias("iso_day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        week_start.alias("first_day_of_week"),
        F.date_add(week_start, 6).alias("last_day_of_week"),
        F.date_format(day, "yyyyMM").alias("month_key"),
        F.month(day).alias("month_of_year"),
        F.dayofmonth(day).alias("day_of_month"),
        F.date_format(day, "MMM").alias("month_name_short"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.trunc(day, "month").alias("first_day_of_month"),
        F.last_day(day).alias("last_day_of_month"),
        (F.year(day) * 10 + quarter).cast("int").alias("quarter_key"),
        quarter.alias("quarter_of_year"),
        (F.datediff(day, quarter_start) + 1).cast("int").alias("day_of_quarter"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter_desc_short"),
        F.concat(F.lit("Quarter "), quarter.cast("string")).alias("quarter_desc"),
        quarter_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_of_quarter"),
        F.year(day).cast("int").alias("year_key"),
        F.trunc(day, "year").alias("first_day_of_year"),
        F.make_date(F.year(day), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        (F.floor((F.dayofmonth(day) - 1) / 7) + 1).cast("int").alias("ordinal_weekday_of_month"),
    ]
