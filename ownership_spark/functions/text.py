"""Unicode-aware white-space handling.

Register exports carry tabs, no-break spaces and other Unicode spaces around
values.  ``trim`` without arguments only removes ASCII spaces, so stripping
passes the full set of characters that Python's ``str.isspace`` accepts
(including the information separators U+001C..U+001F) to ``trim``, which
stays a code-generated string operation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true (29 of them).
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
_ANY_WS = r"(?U)[\s\x{1c}-\x{1f}]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Value without leading and trailing Unicode white space (null stays null)."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def clean(c: Column | str) -> Column:
    """Stripped value, or null when it is blank."""
    return F.nullif(strip(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty or white space only."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def lower_key(c: Column | str) -> Column:
    """Stripped, lower-cased value used for case-insensitive keys."""
    return F.lower(strip(c))


def tokens(c: Column | str) -> Column:
    """White-space separated tokens of a stripped value, blanks removed."""
    return F.filter(F.split(strip(c), _ANY_WS), lambda t: t != F.lit(""))


def first_non_blank(*cols: Column) -> Column:
    """The first value that is not blank, stripped; null when all are blank."""
    return F.coalesce(*[clean(c) for c in cols])


def spaced_key(c: Column | str) -> Column:
    """Stripped, lower-cased text with every run of Unicode white space as one space, for comparing names."""
    return F.lower(F.regexp_replace(strip(c), _ANY_WS, " "))
