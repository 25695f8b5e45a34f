"""Date parsing and contract horizons."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a contract date: four-digit year, two-digit month and day.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Days counted for a fraction of a month in an interval such as '3.5 months'.
DAYS_PER_FRACTIONAL_MONTH = 30


def strict_date(c: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real day; anything else gives NULL."""
    return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def as_date_column(value: Column | _dt.date | str | None) -> Column:
    """A date parameter as a Column; ``None`` means the current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def contract_cutoff(as_of: Column | _dt.date | str | None = None, months: float = 3.5) -> Column:
    """``as_of`` plus a possibly fractional number of months.

    Whole months are added first, then the fraction as 30-day months, the way an interval
    of '3.5 months' is added to a date: 2025-03-22 plus 3.5 months is 2025-07-07.
    """
    whole = int(months)
    days = round((months - whole) * DAYS_PER_FRACTIONAL_MONTH)
    return F.date_add(F.add_months(as_date_column(as_of), whole), days)
