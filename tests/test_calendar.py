"""All columns of the calendar against Python's datetime."""

from __future__ import annotations

import calendar
import datetime as dt

from trialmart.plans.star import CALENDAR_END_EXCLUSIVE, CALENDAR_START, dim_date


def _expected(day):
    iso, quarter = day.isocalendar(), (day.month + 2) // 3
    monday, month_end = day - dt.timedelta(day.weekday()), calendar.monthrange(day.year, day.month)[1]
    quarter_start = dt.date(day.year, 3 * quarter - 2, 1)
    return {
        "the_date": day, "date_key": day.strftime("%Y%m%d"), "day_of_year": day.timetuple().tm_yday,
        "week_key": iso.year * 100 + iso.week, "week_of_year": iso.week, "day_of_week": day.isoweekday() % 7, "iso_day_of_week": day.isoweekday(),
        "day_name": calendar.day_name[day.weekday()], "first_day_of_week": monday, "last_day_of_week": monday + dt.timedelta(6),
        "month_key": day.strftime("%Y%m"), "month_of_year": day.month, "day_of_month": day.day,
        "month_name_short": calendar.month_abbr[day.month], "month_name": calendar.month_name[day.month],
        "first_day_of_month": day.replace(day=1), "last_day_of_month": day.replace(day=month_end),
        "quarter_key": day.year * 10 + quarter, "quarter_of_year": quarter, "day_of_quarter": (day - quarter_start).days + 1,
        "quarter_desc_short": f"Q{quarter}", "quarter_desc": f"Quarter {quarter}", "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": dt.date(day.year, 3 * quarter, calendar.monthrange(day.year, 3 * quarter)[1]),
        "year_key": day.year, "first_day_of_year": dt.date(day.year, 1, 1), "last_day_of_year": dt.date(day.year, 12, 31),
        "ordinal_weekday_of_month": (day.day + 6) // 7,
    }


def test_every_day_and_column(spark):
    rows = {r.the_date: r.asDict() for r in dim_date(spark).collect()}
    days = (CALENDAR_END_EXCLUSIVE - CALENDAR_START).days
    assert len(rows) == days
    for day in (CALENDAR_START + dt.timedelta(i) for i in range(days)):
        assert rows[day] == _expected(day)
