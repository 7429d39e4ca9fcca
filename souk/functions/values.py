"""Column expressions for reading delivered text as typed values.

Raw marketplace files carry every value as text. These helpers decide, with built-in Spark
expressions only (so they stay inside whole-stage code generation), whether a text is a
decimal number or a well-formed timestamp, and convert it tolerantly (bad text becomes NULL)
or strictly (bad text fails the job).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layout of every delivered time value (UTC wall clock).
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A decimal number: optional sign, digits with an optional point, optional exponent,
# surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# A whole number with optional sign and surrounding white space.
WHOLE_PATTERN = r"^\s*([+-]?\d+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a decimal number, False for other text, NULL for NULL."""
    return _col(c).rlike(DECIMAL_PATTERN)


def decimal_or_null(c: str | Column) -> Column:
    """The text as a double when it is a decimal number, else NULL."""
    c = _col(c)
    return F.when(is_decimal_text(c), F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast("double"))


def whole_or_null(c: str | Column) -> Column:
    """The text as an int when it is a whole number that fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_PATTERN), F.regexp_extract(c, WHOLE_PATTERN, 1).try_cast("int"))


def timestamp_or_null(c: str | Column) -> Column:
    """The text as a timestamp when it is a valid ``yyyy-MM-dd HH:mm:ss`` value, else NULL."""
    return F.try_to_timestamp(_col(c), F.lit(TIMESTAMP_FORMAT))


def is_timestamp_text(c: str | Column) -> Column:
    """True when the text is a valid ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return timestamp_or_null(c).isNotNull()


def is_invalid(c: str | Column, target: str) -> Column:
    """True when a present value cannot be read as ``target`` ('timestamp' or 'double')."""
    c = _col(c)
    valid = is_timestamp_text(c) if target == "timestamp" else is_decimal_text(c)
    return c.isNotNull() & ~valid


def strict_text_check(c: str | Column, target: str, name: str) -> Column:
    """Pass the text through, but fail the job on a present value of the wrong form."""
    c = _col(c)
    return F.when(
        is_invalid(c, target),
        F.raise_error(F.concat(F.lit(f"unparsable {target} in column {name}: "), c)),
    ).otherwise(c)


def typed(c: str | Column, target: str) -> Column:
    """Tolerant conversion of text to ``target`` ('timestamp' or 'double')."""
    return timestamp_or_null(c) if target == "timestamp" else decimal_or_null(c)


def date_key(c: str | Column) -> Column:
    """yyyymmdd of a date or timestamp as an int."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def calendar_days(end: str | Column, start: str | Column) -> Column:
    """Number of calendar-date boundaries between two timestamps (may be negative)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hours_between(end: str | Column, start: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    seconds = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return seconds.cast("double") / F.lit(3_600_000_000.0)
