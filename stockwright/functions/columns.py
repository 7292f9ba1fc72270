"""Column expressions shared by the entity maps.

Every leaf of a landed XML record is read as text and converted here, with
built-in expressions only, so that the conversions run inside Spark's
generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the accounting application writes it: digits, at most one '.',
# and an optional leading '-'.  Exponents, 'NaN', '+' and spaces are not numbers.
NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^-?[0-9]+$"
# Date-time texts: a date, optionally a time, optionally an offset or Z.
DATE_ONLY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"
                    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$")
NOON = " 12:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def constant(value: object) -> Column:
    """A literal; a time keeps its wall clock, whatever time zone the driver runs in."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def blank_to_null(c: Column | str) -> Column:
    """An empty element counts as absent."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def text_or_empty(c: Column | str) -> Column:
    """Text of an optional element; absent text is ''."""
    return F.coalesce(_col(c), F.lit(""))


def as_double(c: Column | str) -> Column:
    """Text to double: absent or not a plain number gives 0."""
    c = _col(c)
    parsed = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.coalesce(parsed, F.lit(0.0))


def as_int(c: Column | str, default: int = 0) -> Column:
    """Text to int, truncated toward zero.

    Absent or empty text gives ``default``; text that is not a plain number
    gives 0; a value outside the int range gives 0.
    """
    c = blank_to_null(c)
    number = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    truncated = F.coalesce(number.try_cast("int"), F.lit(0))
    return F.when(c.isNull(), F.lit(default)).otherwise(truncated)


def flag(c: Column | str) -> Column:
    """1 exactly when the text is 'true'; every other text, and absence, is 0."""
    return F.when(_col(c) == F.lit("true"), F.lit(1)).otherwise(F.lit(0))


def inverted_flag(c: Column | str) -> Column:
    """1 - flag(c), used for fields whose stored meaning is the opposite."""
    return F.lit(1) - flag(c)


def normalize_timestamp(c: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` from an XML time text.

    The offset or ``Z`` is dropped, not applied.  A bare date means noon that
    day.  Empty or unparseable text gives null.
    """
    t = F.trim(_col(c))
    return (F.when(t.rlike(DATE_ONLY_PATTERN), F.concat(t, F.lit(NOON)).try_cast("timestamp_ntz"))
            .when(t.rlike(DATETIME_PATTERN), t.try_cast("timestamp_ntz")))


def as_date(c: Column | str, default: str = "1970-01-01") -> Column:
    """A date text (the date part of a date-time is taken); absent gives ``default``."""
    t = F.trim(blank_to_null(c))
    parsed = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(t, 1, 10).try_cast("date"))
    return F.coalesce(parsed, F.lit(default).cast("date"))


def serial_or_lot(serial: Column | str, lot: Column | str) -> Column:
    """The serial number if present and not empty, else the lot number, else ''."""
    return F.coalesce(blank_to_null(serial), _col(lot), F.lit(""))


def value_kind(c: Column | str) -> Column:
    """Class of a value: INTEGER, DECIMAL or STRING (empty text is STRING)."""
    c = _col(c)
    decimal_like = c.rlike(r"^[0-9.-]+$") & (F.length(c) - F.length(F.regexp_replace(c, r"\.", "")) == 1)
    return (F.when(c.rlike(INTEGER_PATTERN), F.lit("INTEGER"))
            .when(decimal_like & c.try_cast("double").isNotNull(), F.lit("DECIMAL"))
            .otherwise(F.lit("STRING")))


def ref_id(c: Column | str) -> Column:
    """ListID of a ``*Ref`` element, or '' when absent."""
    return text_or_empty(_col(c).getField("ListID"))


def ref_name(c: Column | str) -> Column:
    """FullName of a ``*Ref`` element, or '' when absent."""
    return text_or_empty(_col(c).getField("FullName"))
