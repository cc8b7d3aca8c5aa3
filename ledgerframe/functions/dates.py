"""Date helpers: accounting periods and dates stored as free text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def period_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def period_name(date: Column) -> Column:
    """Period label such as 'JUN-17'."""
    return F.upper(F.date_format(date, "MMM-yy"))


def period_counter(date: Column) -> Column:
    """year x 12 + month: September 2017 is 24213."""
    return F.year(date) * 12 + F.month(date)


def _month_number(abbrev: Column) -> Column:
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.element_at(lookup, F.upper(abbrev))


def _ymd(year: Column, month: Column, day: Column) -> Column:
    """A date from parts, NULL when the parts name no real day."""
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month.cast("string"), day.cast("string"))
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-M-d")))


# Patterns of the recognised shapes, matched on trimmed upper-case text.
DMY2 = r"^(\d{1,2})-([A-Z]{3})-(\d{2})$"
DMY4 = r"^(\d{1,2})-([A-Z]{3})-(\d{4})$"
YMD = r"^(\d{4})/(\d{1,2})/(\d{1,2})( \d{1,2}:\d{2}:\d{2})?$"
MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def date_shape(text: Column) -> Column:
    """Which shape the text has: 'DMY2', 'DMY4', 'YMD', 'MDY' or NULL."""
    t = F.upper(F.trim(text))
    return (
        F.when(t.rlike(DMY2), F.lit("DMY2"))
        .when(t.rlike(DMY4), F.lit("DMY4"))
        .when(t.rlike(YMD), F.lit("YMD"))
        .when(t.rlike(MDY), F.lit("MDY"))
    )


def parse_mixed_date(text: Column) -> Column:
    """Parse 'DD-MON-YY', 'DD-MON-YYYY', 'YYYY/MM/DD[ HH:MI:SS]' or 'MM/DD/YYYY'.

    Two-digit years follow the RR rule: 50-99 are 19yy, 00-49 are 20yy.  Any
    other text, or a day that does not exist, gives NULL; the time is dropped.
    """
    t = F.upper(F.trim(text))

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx)

    yy = part(DMY2, 3).cast("int")
    dmy2 = _ymd(F.when(yy >= 50, yy + 1900).otherwise(yy + 2000), _month_number(part(DMY2, 2)), part(DMY2, 1).cast("int"))
    dmy4 = _ymd(part(DMY4, 3).cast("int"), _month_number(part(DMY4, 2)), part(DMY4, 1).cast("int"))
    ymd = _ymd(part(YMD, 1).cast("int"), part(YMD, 2).cast("int"), part(YMD, 3).cast("int"))
    mdy = _ymd(part(MDY, 3).cast("int"), part(MDY, 1).cast("int"), part(MDY, 2).cast("int"))
    return (
        F.when(t.rlike(DMY2), dmy2)
        .when(t.rlike(DMY4), dmy4)
        .when(t.rlike(YMD), ymd)
        .when(t.rlike(MDY), mdy)
    )


def in_range(col: Column, start, end) -> Column:
    """Inclusive range on a date column; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(start))
    if end is not None:
        cond = cond & (col <= F.lit(end))
    return cond


def ntz(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ts_in_days(col: Column, start, end) -> Column:
    """Timestamps falling on the whole days ``start``..``end`` inclusive."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ntz(start))
    if end is not None:
        cond = cond & (col < ntz(end + dt.timedelta(days=1)))
    return cond


def date_label(date: Column, style: str = "us", padded: bool = False) -> Column:
    """Render a date for print.

    'us' gives '06/30/2017', 'iso' '2017-06-30', 'long' 'June 30, 2017'.  With
    ``padded`` the long month name is right-padded to nine characters
    ('June      30, 2017'), as fixed-width report months are.
    """
    if style == "us":
        return F.date_format(date, "MM/dd/yyyy")
    if style == "iso":
        return F.date_format(date, "yyyy-MM-dd")
    if style == "long":
        month = F.date_format(date, "MMMM")
        if padded:
            month = F.rpad(month, 9, " ")
        return F.concat(month, F.lit(" "), F.date_format(date, "dd, yyyy"))
    raise ValueError(f"unknown date style {style!r}")
