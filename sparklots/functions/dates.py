"""Date expressions: tax years, report windows and day-first parsing.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and can be pushed down to Parquet scans where Spark allows.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparklots.rules import DEFAULT_RULES, Rules

# Day-first formats a broker export may use for its dates.
DAY_FIRST_FORMATS = ("d/M/yyyy", "d-M-yyyy")


def tax_year(date: Column) -> Column:
    """The tax year ending 30 June that holds ``date`` (1 July Y-1 .. 30 June Y)."""
    return F.year(F.add_months(date, 6)).cast("int")


def year_start(year: int) -> dt.date:
    """1 July of ``year - 1``: the first day of tax year ``year``."""
    return dt.date(year - 1, 7, 1)


def year_end(year: int) -> dt.date:
    """30 June of ``year``: the last day of tax year ``year``."""
    return dt.date(year, 6, 30)


def report_window(year: int, rules: Rules = DEFAULT_RULES) -> tuple[dt.date, dt.date]:
    """First and last day (both included) of the sales reported for ``year``.

    The default window runs from 30 June of the previous year to 1 July of the
    year, a day wider than the tax year at each end; ``strict_year`` gives the
    exact 1 July to 30 June year.
    """
    if rules.strict_year:
        return year_start(year), year_end(year)
    return dt.date(year - 1, 6, 30), dt.date(year, 7, 1)


def window_tax_years(year: int, rules: Rules = DEFAULT_RULES) -> list[int]:
    """Stored tax years that can hold a sale of the report window of ``year``."""
    return [year] if rules.strict_year else [year - 1, year, year + 1]


def in_window(date: Column, year: int, rules: Rules = DEFAULT_RULES) -> Column:
    first, last = report_window(year, rules)
    return date.between(F.lit(first), F.lit(last))


def parse_day_first(text: Column, formats=DAY_FIRST_FORMATS) -> Column:
    """Parse a day-first date; NULL unless one of ``formats`` matches a real day.

    ``try_to_date`` returns NULL for impossible days such as 31 February, so a
    bad date never aborts the job. Four-digit years only: a two-digit year is
    rejected rather than guessed.
    """
    shape = text.rlike(r"^[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}$")
    parsed = F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])
    return F.when(shape, parsed)


MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
# What a format letter stands for in a written date. Spark's own patterns take no
# month in capitals and put every two-digit year after 1999.
_WRITTEN = {
    "d": "([0-9]{1,2})", "dd": "([0-9]{1,2})", "M": "([0-9]{1,2})", "MM": "([0-9]{1,2})",
    "MMM": "([A-Za-z]{3})", "MMMM": "([A-Za-z]+)", "yy": "([0-9]{2})", "yyyy": "([0-9]{4})",
}


def parse_date(text: Column, date_format: str) -> Column:
    """The date written in ``date_format``; NULL for other text and for impossible days.

    The format names day (``d``), month (``M`` for a number, ``MMM`` for a short
    and ``MMMM`` for a full English name, in any case) and year (``yyyy`` or
    ``yy``) once each, in any order, with any other characters between them. Day
    and month may have one digit or two. Two-digit years from 69 are in the 1900s,
    others in the 2000s.
    """
    parts = re.findall(r"d+|M+|y+|[^dMy]+", date_format)
    fields = [part for part in parts if part[0] in "dMy"]
    if sorted(part[0] for part in fields) != ["M", "d", "y"] or any(part not in _WRITTEN for part in fields):
        raise ValueError(f"not a format with one day, month and year: {date_format!r}")
    pattern = "^" + "".join(_WRITTEN.get(part) or re.sub(r"([^\w\s])", r"\\\1", part) for part in parts) + "$"
    found = {part[0]: F.regexp_extract(text, pattern, i + 1) for i, part in enumerate(fields)}
    forms = {part[0]: part for part in fields}
    month, year = found["M"], found["y"]
    if len(forms["M"]) > 2:
        names = [name[:3] if forms["M"] == "MMM" else name for name in MONTHS]
        month = F.array_position(F.array(*[F.lit(name) for name in names]), F.lower(month)).cast("string")
    if forms["y"] == "yy":
        year = F.concat(F.when(year >= "69", "19").otherwise("20"), year)
    written = F.concat_ws("-", year, month, found["d"])
    return F.when(text.rlike(pattern), F.try_to_date(written, "yyyy-M-d"))
