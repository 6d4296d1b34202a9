"""Column functions that parse delivered text into typed values.

All of them stay JVM-side (regex and casts) and return NULL instead of failing on bad input, so one bad cell
never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() removes it (str.isspace()), as a Java regex character class.
PY_WHITESPACE = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (the full Unicode set, not only blanks)."""
    return F.regexp_replace(c, f"^{PY_WHITESPACE}+|{PY_WHITESPACE}+$", "")


def text_value(c: Column) -> Column:
    """Cell text: strip white space, then strip '"' characters at both ends; empty gives NULL."""
    stripped = F.regexp_replace(strip_whitespace(c), '^"+|"+$', "")
    return F.when(stripped != "", stripped)


def decimal_text_value(c: Column) -> Column:
    """A Belgian decimal cell ('849,81') as double: spaces removed, ',' to '.', plain decimal only, else NULL.

    '1.234,56' (thousand separator) becomes '1.234.56' and is rejected, as are exponents and special values.
    """
    s = F.translate(F.regexp_replace(text_value(c), " ", ""), ",", ".")
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def int_text_value(c: Column) -> Column:
    """An integer cell; else its decimal reading truncated toward zero; else NULL ('1,0' gives 1)."""
    s = text_value(c)
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast("int")).otherwise(decimal_text_value(c).try_cast("int"))


def trimmed_int(c: Column) -> Column:
    """Integer from text after trimming blanks; NULL unless it is a plain integer."""
    s = F.trim(c)
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast("int"))


def trimmed_decimal(c: Column) -> Column:
    """Double from text after trimming blanks; NULL unless it is a plain decimal with '.' as separator."""
    s = F.trim(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
