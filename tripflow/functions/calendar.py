"""Calendar parts of trip times and their Turkish names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names shown on the dashboard, Sunday = 1 through Saturday = 7 (Turkish letters).
WEEKDAY_NAMES_TR = ["Pazar", "Pazartesi", "Salı", "Çarşamba", "Perşembe", "Cuma", "Cumartesi"]

# Month names shown on the dashboard, January = 1 through December = 12 (plain ASCII).
MONTH_NAMES_TR = [
    "Ocak",
    "Subat",
    "Mart",
    "Nisan",
    "Mayis",
    "Haziran",
    "Temmuz",
    "Agustos",
    "Eylul",
    "Ekim",
    "Kasim",
    "Aralik",
]


def _lookup(names: list[str], index: Column) -> Column:
    # A literal map keyed 1..n; try_element_at gives NULL for any other key or NULL,
    # where an array lookup would throw on 0 and wrap around on negative indexes.
    table = F.create_map(*chain.from_iterable((F.lit(i + 1), F.lit(n)) for i, n in enumerate(names)))
    return F.try_element_at(table, index.cast("int"))


def weekday_name_tr(day_index: Column) -> Column:
    """Turkish weekday name for 1-7 (Sunday = 1); NULL for anything else."""
    return _lookup(WEEKDAY_NAMES_TR, day_index)


def month_name_tr(month_index: Column) -> Column:
    """Turkish month name for 1-12; NULL for anything else."""
    return _lookup(MONTH_NAMES_TR, month_index)


def calendar_parts(ts: Column, prefix: str) -> dict[str, Column]:
    """Year, month 1-12, weekday 1-7 with Sunday = 1, and hour 0-23 of a timestamp.

    Trip times are wall-clock times read in a UTC session, so the parts are those
    of the text the time was parsed from.  A NULL time gives four NULLs.
    """
    return {
        f"{prefix}_year": F.year(ts),
        f"{prefix}_month": F.month(ts),
        f"{prefix}_dayofweek": F.dayofweek(ts),
        f"{prefix}_hour": F.hour(ts),
    }


def trip_date(ts: Column) -> Column:
    """The calendar date of a trip time (the time of day dropped)."""
    return F.to_date(ts)
