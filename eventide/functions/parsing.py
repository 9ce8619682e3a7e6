"""Strict text-to-number parsing.

Spark's casts trim white space and accept forms that raw feeds must not
silently pass (a trailing carriage return, a leading byte-order mark), so
every numeric field is checked against an explicit pattern before the cast.
The cast itself is a `try_cast`, so an out-of-range value becomes null
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then ASCII digits; \A and \z anchor the whole text
# (a plain $ would also match before a final line break).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# An optional sign, digits, an optional fraction and an optional exponent.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# The report time layout of position reports.
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: str | Column) -> Column:
    """BIGINT when the text is a plain decimal integer that fits, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def strict_int(c: str | Column) -> Column:
    """INT when the text is a plain decimal integer that fits, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_double(c: str | Column) -> Column:
    """DOUBLE when the text is a plain decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def is_number(c: str | Column) -> Column:
    """True when the text is a plain decimal number; null text is not."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def report_time(c: str | Column) -> Column:
    """TIMESTAMP from 'yyyy-MM-dd HH:mm:ss' text, null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(REPORT_TIME_FORMAT))


def normalized_word(c: str | Column) -> Column:
    """Trimmed, lower-cased text, for labels fed in mixed case and spacing."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
