"""Calendar keys for daily observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"
MONTH_FORMAT = "yyyy-MM"


def strict_date(c: Column | str) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL.

    Malformed text such as ``N/A``, ``31/12/2023``, ``2023-02-30`` or
    ``20220115`` gives NULL instead of failing the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    # a cast reads well-formed text several times faster than a pattern does
    return F.when(col.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), col.try_cast("date")).otherwise(F.try_to_date(col, DAY_FORMAT))


def month_key(day: Column | str) -> Column:
    """``yyyy-MM`` text of a date; NULL for a NULL date."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_format(col, MONTH_FORMAT)


def week_start(day: Column | str) -> Column:
    """The Monday on or before the day (ISO week start)."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_trunc("week", col).cast("date")
