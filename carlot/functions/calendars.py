"""Calendar tables: date spines, a daily date dimension and 52/53-week fiscal calendars.

Spines are generated with ``spark.range`` (distributed, no driver-side
list) and every calendar field is a native column expression.  Weeks start on
Sunday unless stated (``iso_`` fields start on Monday).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_PARTS = ("minute", "hour", "day", "week", "month", "quarter", "year")
CLOCK_SECONDS = {"minute": 60, "hour": 3600}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, datepart: str = "day") -> DataFrame:
    """One row per period from ``start`` up to but excluding ``end``, in column ``date_<part>``.

    Hours and minutes are timestamps; their bounds are dates or zone-less times, in UTC.
    """
    if datepart not in DATE_PARTS:
        raise ValueError(f"datepart must be one of {DATE_PARTS}")
    if datepart in CLOCK_SECONDS:
        first, last = calendar.timegm(start.timetuple()), calendar.timegm(end.timetuple())
        return spark.range(first, max(first, last), CLOCK_SECONDS[datepart]).select(F.timestamp_seconds("id").alias(f"date_{datepart}"))
    months = {"month": 1, "quarter": 3, "year": 12}
    start_lit = F.lit(start).cast("date")
    if datepart in ("day", "week"):
        step = 1 if datepart == "day" else 7
        count = -(-(end - start).days // step)
        values = F.date_add(start_lit, (F.col("id") * step).cast("int"))
    else:
        span = (end.year - start.year) * 12 + (end.month - start.month)
        count = max(0, -(-span // months[datepart]) + 1)
        values = F.add_months(start_lit, (F.col("id") * months[datepart]).cast("int"))
    out = spark.range(0, max(count, 0)).select(values.alias(f"date_{datepart}"))
    return out.filter(F.col(f"date_{datepart}") < F.lit(end).cast("date"))


def base_dates(
    spark: SparkSession,
    as_of: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    n_dateparts: int | None = None,
    datepart: str = "day",
) -> DataFrame:
    """A spine between two bounds, or from ``n_dateparts`` periods before ``as_of`` until the day after it.

    Returns ``date_<part>`` as a timestamp, like the spine it is built on.
    """
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or n_dateparts")
    if start is None:
        if n_dateparts is None:
            raise ValueError("give start and end, or n_dateparts")
        if datepart in CLOCK_SECONDS:
            start = dt.datetime.combine(as_of, dt.time()) - dt.timedelta(seconds=n_dateparts * CLOCK_SECONDS[datepart])
        elif datepart in ("day", "week"):
            start = as_of - dt.timedelta(days=n_dateparts * (7 if datepart == "week" else 1))
        else:
            months = n_dateparts * {"month": 1, "quarter": 3, "year": 12}[datepart]
            total = as_of.year * 12 + (as_of.month - 1) - months
            start = dt.date(total // 12, total % 12 + 1, 1)
        end = as_of + dt.timedelta(days=1)
    spine = date_spine(spark, start, end, datepart)
    return spine.select(F.col(f"date_{datepart}").cast("timestamp").alias(f"date_{datepart}"))


# Day and week fields ----------------------------------------------------------

def date_part(part: str, d) -> Column:
    """A named field of a date (year, month, day, dayofweek, week, quarter, ...)."""
    return F.date_part(F.lit(part), _col(d))

def day_of_week(d) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(d))


def iso_day_of_week(d) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(_col(d)) + 1


def week_start(d) -> Column:
    """The Sunday on or before the date."""
    return F.date_sub(_col(d), day_of_week(d) - 1)


def week_end(d) -> Column:
    return F.date_add(week_start(d), 6)


def week_of_year(d) -> Column:
    """Sunday-based week number, 0 to 53: floor((day_of_year + 7 - day_of_week) / 7)."""
    return F.floor((F.dayofyear(_col(d)) + 7 - day_of_week(d)) / 7).cast("int")


def iso_week_start(d) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(d)).cast("date")


def iso_week_end(d) -> Column:
    return F.date_add(iso_week_start(d), 6)


def iso_week_of_year(d) -> Column:
    return F.weekofyear(_col(d))


def day_name(d, short: bool = True) -> Column:
    return F.date_format(_col(d), "EEE" if short else "EEEE")


def month_name(d, short: bool = True) -> Column:
    return F.date_format(_col(d), "MMM" if short else "MMMM")


def calendar_fields(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Day, week and ISO-week fields of a date column."""
    d = F.col(date_col)
    return df.select(
        d.alias(date_col),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        day_of_week(d).alias("day_of_week"),
        iso_day_of_week(d).alias("iso_day_of_week"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        week_start(d).alias("week_start"),
        week_end(d).alias("week_end"),
        week_of_year(d).alias("week_of_year"),
        iso_week_start(d).alias("iso_week_start"),
        iso_week_end(d).alias("iso_week_end"),
        iso_week_of_year(d).alias("iso_week_of_year"),
    )


# Relative dates: every helper takes the reference date explicitly.

def n_days_ago(n: int, as_of) -> Column:
    return F.date_sub(F.lit(as_of).cast("date"), n)


def n_days_away(n: int, as_of) -> Column:
    return F.date_add(F.lit(as_of).cast("date"), n)


def n_weeks_ago(n: int, as_of) -> Column:
    """The Sunday starting the week ``n`` weeks before ``as_of``."""
    return week_start(F.date_sub(F.lit(as_of).cast("date"), 7 * n))


def n_weeks_away(n: int, as_of) -> Column:
    return week_start(F.date_add(F.lit(as_of).cast("date"), 7 * n))


def n_months_ago(n: int, as_of) -> Column:
    """The first day of the month ``n`` months before ``as_of``."""
    return F.trunc(F.add_months(F.lit(as_of).cast("date"), -n), "month")


def n_months_away(n: int, as_of) -> Column:
    return F.trunc(F.add_months(F.lit(as_of).cast("date"), n), "month")


def last_month_name(as_of, short: bool = True) -> Column:
    return month_name(n_months_ago(1, as_of), short)


def next_month_name(as_of, short: bool = True) -> Column:
    return month_name(n_months_away(1, as_of), short)


def last_month_number(as_of) -> Column:
    return F.month(n_months_ago(1, as_of))


def next_month_number(as_of) -> Column:
    return F.month(n_months_away(1, as_of))


def today_in(zone: str, now_utc) -> Column:
    """The calendar date in ``zone`` at ``now_utc`` (UTC wall-clock time), whatever the session time zone."""
    wall = F.lit(str(now_utc)).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), wall))


def periods_since(d, as_of, period: str = "day") -> Column:
    """Period boundaries crossed from ``d`` up to ``as_of`` (both truncated first)."""
    a = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    if period == "day":
        return F.datediff(a, _col(d)).cast("bigint")
    if period == "week":
        return (F.datediff(week_start(a), week_start(d)) / 7).cast("bigint")
    if period == "month":
        return ((F.year(a) * 12 + F.month(a)) - (F.year(_col(d)) * 12 + F.month(_col(d)))).cast("bigint")
    if period == "year":
        return (F.year(a) - F.year(_col(d))).cast("bigint")
    raise ValueError("period must be day, week, month or year")


def _period(number: Column, name: Column, first: Column, last: Column) -> Column:
    """A calendar period as one value: its number, its name and the days it spans."""
    return F.struct(number.alias("number"), name.alias("name"), first.alias("first_day"), last.alias("last_day"))


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Daily calendar from ``start`` up to but excluding ``end``.

    Every period a day lies in (``week`` from Sunday, ``iso_week`` from Monday, ``month``,
    ``quarter``, ``year``) is one struct of ``number``, ``name``, ``first_day`` and
    ``last_day``, so a report groups by the name and joins or filters on the bounds.
    ``last_year`` holds the days to compare with: the same calendar day, and the same
    weekday 52 weeks back.
    """
    d = F.col("date_day")
    iso_name = F.concat(F.year(F.date_add(iso_week_start(d), 3)), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))
    quarter_first, year_first = F.trunc(d, "quarter"), F.trunc(d, "year")
    return date_spine(spark, start, end, "day").select(
        d.alias("date"),
        day_name(d, short=False).alias("weekday"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.date_sub(d, 1).alias("day_before"),
        F.date_add(d, 1).alias("day_after"),
        _period(week_of_year(d), F.date_format(week_start(d), "d MMM yyyy"), week_start(d), week_end(d)).alias("week"),
        _period(F.weekofyear(d), iso_name, iso_week_start(d), iso_week_end(d)).alias("iso_week"),
        _period(F.month(d), F.date_format(d, "MMMM yyyy"), F.trunc(d, "month"), F.last_day(d)).alias("month"),
        _period(F.quarter(d), F.concat(F.year(d), F.lit("-Q"), F.quarter(d)), quarter_first,
                F.date_sub(F.add_months(quarter_first, 3), 1)).alias("quarter"),
        _period(F.year(d), F.year(d).cast("string"), year_first, F.date_sub(F.add_months(year_first, 12), 1)).alias("year"),
        F.struct(F.add_months(d, -12).alias("same_day"), F.date_sub(d, 364).alias("same_weekday")).alias("last_year"),
    )


# Fiscal calendars -------------------------------------------------------------

def _fiscal_year_end(calendar_year: Column, year_end_month: int, week_start_day: int) -> Column:
    """Week-end day nearest the last day of ``year_end_month`` in ``calendar_year``.

    ``week_start_day`` uses Sunday = 1, so weeks end on the day before it.
    """
    month_end = F.last_day(F.make_date(calendar_year, F.lit(year_end_month), F.lit(1)))
    week_end_dow = (week_start_day + 5) % 7 + 1
    back = F.pmod(F.dayofweek(month_end) - F.lit(week_end_dow), F.lit(7))
    return F.when(back <= 3, F.date_sub(month_end, back)).otherwise(F.date_add(month_end, 7 - back))


def fiscal_year_dates(
    dates: DataFrame,
    date_col: str = "date_day",
    year_end_month: int = 12,
    week_start_day: int = 1,
    shift_year: int = 1,
) -> DataFrame:
    """52/53-week fiscal year of every date, keeping only fiscal years the dates fully cover.

    A fiscal year ends on the week-end day nearest the last day of
    ``year_end_month`` and is labelled with that month's calendar year minus
    ``shift_year``.  Each date's year is found with column arithmetic (the
    first of three candidate year ends on or after it), so no join is needed.
    """
    d = F.col(date_col)
    y = F.year(d)
    ends = [_fiscal_year_end(y + k, year_end_month, week_start_day) for k in (-1, 0, 1)]
    befores = [_fiscal_year_end(y + k, year_end_month, week_start_day) for k in (-2, -1, 0)]
    fy_end = F.when(d <= ends[0], ends[0]).when(d <= ends[1], ends[1]).otherwise(ends[2])
    prev_end = F.when(d <= ends[0], befores[0]).when(d <= ends[1], befores[1]).otherwise(befores[2])
    end_year = F.when(d <= ends[0], y - 1).when(d <= ends[1], y).otherwise(y + 1)
    opens = F.date_add(prev_end, 1)
    first, last = dates.agg(F.min(d), F.max(d)).first()
    return dates.filter((opens >= F.lit(first)) & (fy_end <= F.lit(last))).select(
        d.alias("date"),
        (end_year - shift_year).alias("fiscal_year"),
        (F.floor(F.datediff(d, opens) / 7) + 1).cast("int").alias("week"),
        (F.datediff(fy_end, prev_end) / 7).cast("int").alias("weeks_in_year"),
        opens.alias("year_opens"),
        fy_end.alias("year_closes"),
    )


# Weeks before each of a quarter's three periods, and at its end.
PERIOD_BORDERS = (0, 4, 9, 13)


def fiscal_periods(
    dates: DataFrame,
    date_col: str = "date_day",
    year_end_month: int = 12,
    week_start_day: int = 1,
    shift_year: int = 1,
) -> DataFrame:
    """Retail 4-5-4 calendar: each 13-week quarter holds periods of 4, 5 and 4 weeks.

    One row per date with its ``quarter`` (1 to 4), ``period`` (1 to 12), the week within the
    period, the period's first day and ``compare_with``, the same weekday of the same retail
    week one year earlier.  Week 53 of a long year lengthens period 12.
    """
    years = fiscal_year_dates(dates, date_col, year_end_month, week_start_day, shift_year)
    full_weeks = F.least(F.col("week"), F.lit(52)) - 1
    quarter = F.floor(full_weeks / 13).cast("int")
    in_quarter = F.pmod(full_weeks, F.lit(13))
    part = F.when(in_quarter < PERIOD_BORDERS[1], 0).when(in_quarter < PERIOD_BORDERS[2], 1).otherwise(2)
    weeks_before = quarter * 13 + F.array(*[F.lit(w) for w in PERIOD_BORDERS])[part]
    return years.select(
        "date", "fiscal_year", "week", (quarter + 1).alias("quarter"), (quarter * 3 + part + 1).alias("period"),
        (F.col("week") - weeks_before).alias("week_in_period"),
        F.date_add("year_opens", weeks_before * 7).alias("period_opens"),
        F.date_sub("date", 364).alias("compare_with"),
    )
