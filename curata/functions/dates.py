"""Date and time expressions for study exports.

Exports hold dates as text with sentinels (``2929-01-01``, ``####``) and several
layouts. Everything here nulls sentinels first, then tries each layout with the
``try_`` parsers, so junk gives null instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curata.functions.ids import _col

# Sentinel fragments that mark a date as missing.
DATE_SENTINELS = ("2929", "####")

# Layouts accepted for tablet finish times, tried in this order.
FINISH_TIME_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "M/d/yy H:mm", "M/d/yyyy H:mm:ss")

DAYS_PER_YEAR = 365.2425


def null_sentinels(c: Column | str, sentinels=DATE_SENTINELS) -> Column:
    """Null for blank text or text containing a sentinel; the value otherwise."""
    c = _col(c)
    bad = F.trim(c) == ""
    for s in sentinels:
        bad = bad | c.contains(s)
    return F.when(~bad, c)


def parse_date(c: Column | str, layout: str = "yyyy-MM-dd") -> Column:
    """Parse an export date; blank, sentinel and junk give null."""
    return F.try_to_date(null_sentinels(c), layout)


# Finish-time layouts as patterns over (month, day, year, hour, minute, second);
# two-digit years are 20yy and a layout without seconds has second 0.
_LAYOUT_PATTERNS = {
    "yyyy-MM-dd HH:mm:ss": (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", ("y", "m", "d", "H", "M", "S")),
    "M/d/yy H:mm": (r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$", ("m", "d", "yy", "H", "M")),
    "M/d/yyyy H:mm:ss": (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$", ("m", "d", "y", "H", "M", "S")),
}


def _parse_layout(text: Column, layout: str) -> Column:
    pattern, parts = _LAYOUT_PATTERNS[layout]
    got = {name: F.regexp_extract(text, pattern, i + 1) for i, name in enumerate(parts)}
    year = got["y"].cast("int") if "y" in got else F.lit(2000) + got["yy"].cast("int")
    second = got["S"].cast("int") if "S" in got else F.lit(0)
    ts = F.try_make_timestamp_ntz(year, got["m"].cast("int"), got["d"].cast("int"), got["H"].cast("int"),
                                  got["M"].cast("int"), second)
    return F.when(text.rlike(pattern), ts)


def parse_datetime(c: Column | str, layouts=FINISH_TIME_LAYOUTS, sentinels=DATE_SENTINELS) -> Column:
    """Parse mixed-layout text as ``timestamp_ntz``.

    Runs of spaces collapse to one and outer spaces go; sentinels and anything
    matching no layout (or naming an impossible date) give null. ``'3/5/19
    9:07'`` and ``'3/5/2019  09:07:00'`` both give 2019-03-05 09:07:00. The
    fields are read per layout and assembled as a wall-clock time, so the
    session time zone never shifts a value.
    """
    text = F.trim(F.regexp_replace(null_sentinels(c, sentinels), " +", " "))
    return F.coalesce(*[_parse_layout(text, fmt) for fmt in layouts])


def age_years(date: Column | str, dob: Column | str) -> Column:
    """Age in years: elapsed days / 365.2425."""
    return F.datediff(_col(date), _col(dob)) / F.lit(DAYS_PER_YEAR)


def age_months(date: Column | str, dob: Column | str) -> Column:
    """Whole months by calendar fields: ``floor(12*dYear + dMonth + dDay/31)``.

    Born 2019-01-31 and seen 2020-02-29 gives 12, where ``months_between``
    would give 13.
    """
    d, b = _col(date), _col(dob)
    months = (F.year(d) - F.year(b)) * 12 + (F.month(d) - F.month(b)) + (F.dayofmonth(d) - F.dayofmonth(b)) / 31.0
    return F.floor(months).cast("int")


def day_diff(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed days, floored: one hour before midnight of ``earlier`` is -1.

    Both sides are compared as wall-clock times (``timestamp_ntz``), so the
    session time zone and daylight-saving changes do not move the result.
    """
    secs = F.timestamp_diff("SECOND", _col(earlier).cast("timestamp_ntz"), _col(later).cast("timestamp_ntz"))
    return F.floor(secs / 86400).cast("int")


def quarter_before(date: Column | str) -> Column:
    """First day of the latest calendar quarter starting strictly before the date.

    2020-04-01 gives 2020-01-01; 2020-04-02 gives 2020-04-01.
    """
    return F.trunc(F.date_sub(_col(date), 1), "quarter")


def outside_grace(date: Column | str, as_of, days: int = 14) -> Column:
    """True when the date differs from ``as_of`` by more than ``days``; null
    dates give false."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.coalesce(F.abs(F.datediff(_col(date), as_of_col)) > days, F.lit(False))
