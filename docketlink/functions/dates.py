"""Date parsing and arithmetic as native column expressions.

Source dates arrive as text in several layouts. Each parser accepts a fixed,
documented list of layouts, validates the calendar date, and yields null for
anything else, so a single bad value never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_text

# Year-first layouts: 2016-03-04, 20160304 and 2016/03/04 (one separator kind per value).
YMD_PATTERN = r"^(\d{4})([-/]?)(\d{2})\2(\d{2})$"

# Month-first layouts: M/D/YYYY or M/D/YY, one or two digits for month and day.
MDY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$"


def parse_date_ymd(col: Column | str) -> Column:
    """Parse a year-first date (``YYYY-MM-DD``, ``YYYYMMDD`` or ``YYYY/MM/DD``).

    Anything else, including impossible dates such as 2016-02-30, gives null.
    One guard regex checks the layout; the date itself is read by Spark's
    native formatter, which rejects impossible calendar dates.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(F.translate(c, "-/", ""), "yyyyMMdd"))


def parse_date_mdy(col: Column | str, pivot: int = 69) -> Column:
    """Parse a month-first date (``M/D/YYYY`` or ``M/D/YY``), ignoring surrounding blanks.

    Two-digit years from ``pivot`` to 99 mean 19xx, the rest 20xx. Text that is
    not a valid calendar date (``00/00/0000``, ``13/45/2016``) and null give null.
    """
    c = trim_text(F.col(col) if isinstance(col, str) else col)
    four_digit_year = F.length(F.substring_index(c, "/", -1)) == 4
    short = F.try_to_date(c, "M/d/yy")
    short = F.when(F.year(short) >= 2000 + pivot, F.add_months(short, -1200)).otherwise(short)
    parsed = F.when(four_digit_year, F.try_to_date(c, "M/d/yyyy")).otherwise(short)
    return F.when(c.rlike(MDY_PATTERN), parsed)
