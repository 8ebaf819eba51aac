"""Text-to-value parsing that never fails on bad input.

Message fields arrive as free text.  Every parser here returns NULL for text it
cannot read instead of raising, so one malformed record can never stop a job,
whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.schemas import TIME_FORMAT

# A plain decimal number: optional sign, digits with an optional fraction, and an
# optional exponent.  Anything else (words, hex, 'Infinity', type suffixes) is rejected.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exactly yyyy-MM-dd HH:mm:ss with every part zero-padded.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


# Blanks ignored around numbers: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def _strip_whitespace(s: Column) -> Column:
    return F.btrim(s, F.lit(WHITESPACE))


def trim_spaces(s: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(s)


def parse_decimal(s: Column) -> Column:
    """Text to double: a decimal number with surrounding white space ignored.

    'NaN' in any letter case gives NaN; empty or unreadable text gives NULL.
    """
    t = _strip_whitespace(s)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(F.lower(t) == "nan", F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_integer(s: Column) -> Column:
    """Text to int: a decimal number truncated toward zero ('1.0' gives 1, '-2.7' gives -2).

    Text that is not a decimal number, or lies outside the int range, gives NULL.
    """
    t = _strip_whitespace(s)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double").try_cast("int"))


def parse_time(s: Column) -> Column:
    """Text to timestamp, accepting exactly ``yyyy-MM-dd HH:mm:ss`` naming a real instant.

    The text is read as wall-clock time in the session time zone (UTC for trip
    data), so a daylight-saving gap hour such as 02:30 keeps hour 2.  Unpadded parts,
    fractional seconds, surrounding blanks and impossible dates give NULL.  The
    parsed time must format back to the same text, so the rule holds even in a
    session that parses times leniently (legacy parser policy).
    """
    ts = F.try_to_timestamp(s, F.lit(TIME_FORMAT))
    return F.when(s.rlike(TIME_PATTERN) & (F.date_format(ts, TIME_FORMAT) == s), ts)


def normalize_id(s: Column) -> Column:
    """Remove every lower-case 'i' and 'd' from a trip id ('id12d3i' gives '123').

    This is the id clean-up the trip feeds have always used: the pattern is a
    character class, so the letters are removed wherever they occur, and leading
    zeros are kept.
    """
    return F.regexp_replace(s, "[id]", "")
