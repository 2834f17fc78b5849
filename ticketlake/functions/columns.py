"""Column expressions shared by the silver and gold tables.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bucket labels, in the order the CASE expression tests them.
NEW = "New (0-7 days)"
ACTIVE = "Active (8-30 days)"
AGING = "Aging (31-60 days)"
CRITICAL = "Critical (60+ days)"
BUCKETS = (NEW, ACTIVE, AGING, CRITICAL)

# Upper bounds (inclusive, in days open) of the first three buckets; the
# critical flag is raised above the last one.
NEW_MAX_DAYS = 7
ACTIVE_MAX_DAYS = 30
AGING_MAX_DAYS = 60

UNASSIGNED_OWNER = "Unassigned"
UNASSIGNED_DEPARTMENT = "UNASSIGNED"
DEFAULT_AS_OF = _dt.date(2026, 7, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: _dt.date | str | Column) -> Column:
    """A date literal from a date, an ISO string or an existing column."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def to_date(ts: str | Column) -> Column:
    """Date part of a timestamp; NULL stays NULL."""
    return col(ts).cast("date")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed calendar days from ``start`` to ``end`` (end minus start)."""
    return F.datediff(col(end), col(start))


def days_open(created: str | Column, as_of) -> Column:
    """Calendar days from the creation date to ``as_of``; negative for later dates."""
    return days_between(to_date(created), date_lit(as_of))


def age_bucket(days: str | Column) -> Column:
    """Four age buckets, first match wins; a NULL age falls into the last one."""
    d = col(days)
    return (
        F.when(d <= NEW_MAX_DAYS, F.lit(NEW))
        .when(d <= ACTIVE_MAX_DAYS, F.lit(ACTIVE))
        .when(d <= AGING_MAX_DAYS, F.lit(AGING))
        .otherwise(F.lit(CRITICAL))
    )


def critical_flag(days: str | Column) -> Column:
    """1 when older than the aging bound, else 0 (also for NULL ages)."""
    return F.when(col(days) > AGING_MAX_DAYS, F.lit(1)).otherwise(F.lit(0))


def local_part(address: str | Column) -> Column:
    """Text before the first '@'; '' when there is none; NULL for NULL."""
    a = col(address)
    return F.substring(a, F.lit(1), F.instr(a, "@") - 1)


def domain_part(address: str | Column) -> Column:
    """Text after the first '@'; the whole value when there is none."""
    a = col(address)
    return F.substring(a, F.instr(a, "@") + 1, F.lit(2147483647))


def display_name(name: str | Column, department: str | Column) -> Column:
    """``name (department)``; NULL when either part is NULL."""
    return F.concat(col(name), F.lit(" ("), col(department), F.lit(")"))


def round1(x: str | Column) -> Column:
    """Round half away from zero to one decimal place."""
    return F.round(col(x), 1)


def percent_decimal(part: Column, whole: Column) -> Column:
    """part * 100 / whole as an exact decimal, rounded to one place."""
    return F.round(part * F.lit(Decimal("100.0")) / whole, 1)


def year_month(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def strip_ws(c: str | Column) -> Column:
    """Text with leading and trailing white space (Unicode rules) removed."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def norm_text(c: str | Column) -> Column:
    """Text stripped of surrounding white space, then lower-cased."""
    return F.lower(strip_ws(c))


def wall_clock(t: _dt.datetime | Column) -> Column:
    """A wall-clock time without zone. Python times go in as text: as timestamps
    they would shift where the process and the session have different zones."""
    return (t if isinstance(t, Column) else F.lit(t.isoformat(sep=" "))).cast("timestamp_ntz")
