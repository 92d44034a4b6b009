"""Date text normalisation.

Register exports mix ISO dates, day-first slashed dates, dotted and dashed
European forms, compact ``yyyyMMdd``, English month names and ISO timestamps.
``normalize_date`` keeps the precision that was given (year, month or day);
``coarsen_birth_date`` never keeps a day.  Both are pure Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
_ISO_MONTH = r"^\d{4}-\d{2}$"
_ISO_YEAR = r"^\d{4}$"
_SLASHED = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2})[T ]\d{1,2}:\d{2}(:\d{2}([.,]\d+)?)?\s?(Z|[+-]\d{2}(:?\d{2})?)?$"

_MONTH_WORD = r"[A-Za-z]{3,9}"

# Day-precision forms tried in order after the pass-through and slashed rules,
# each with the text shape that must hold before the (costly) parse is tried.
DAY_FORMATS = (
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("yyyy/M/d", r"^\d{4}/\d{1,2}/\d{1,2}$"),
    ("yyyyMMdd", r"^\d{8}$"),
    ("d.M.yyyy", r"^\d{1,2}\.\d{1,2}\.\d{4}$"),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("d MMM yyyy", rf"^\d{{1,2}} {_MONTH_WORD} \d{{4}}$"),
    ("d MMMM yyyy", rf"^\d{{1,2}} {_MONTH_WORD} \d{{4}}$"),
    ("MMM d, yyyy", rf"^{_MONTH_WORD} \d{{1,2}}, \d{{4}}$"),
    ("MMMM d, yyyy", rf"^{_MONTH_WORD} \d{{1,2}}, \d{{4}}$"),
)
# Month-precision forms.
MONTH_FORMATS = (
    ("MMM yyyy", rf"^{_MONTH_WORD} \d{{4}}$"),
    ("MMMM yyyy", rf"^{_MONTH_WORD} \d{{4}}$"),
)


def _first_date(s: Column, formats: tuple[tuple[str, str], ...]) -> Column:
    """The first form whose shape matches and whose parse gives a real date."""
    return F.coalesce(*[F.when(s.rlike(shape), F.try_to_date(s, fmt)) for fmt, shape in formats])


def _parsed_day(s: Column) -> Column:
    """Day-precision date parsed from a free form, or null."""
    ts_day = F.regexp_extract(s, _TIMESTAMP, 1)
    return F.when(s.rlike(_TIMESTAMP), F.try_to_date(ts_day, "yyyy-MM-dd")).otherwise(
        _first_date(s, DAY_FORMATS)
    )


def normalize_date(c: Column | str) -> Column:
    """ISO text for a mixed-format date, keeping year, month or day precision.

    ``YYYY-MM-DD``, ``YYYY-MM`` and ``YYYY`` pass unchanged without a calendar
    check; ``D/M/YYYY`` is reordered day first, zero-padded and unchecked; other
    forms must be real dates.  Anything else is null.  The input must already
    be stripped (canonical columns are); see ``text.clean``.
    """
    s = F.nullif(c if not isinstance(c, str) else F.col(c), F.lit(""))
    slashed = F.concat_ws(
        "-",
        F.regexp_extract(s, _SLASHED, 3),
        F.lpad(F.regexp_extract(s, _SLASHED, 2), 2, "0"),
        F.lpad(F.regexp_extract(s, _SLASHED, 1), 2, "0"),
    )
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s.rlike(_ISO_DAY) | s.rlike(_ISO_MONTH) | s.rlike(_ISO_YEAR), s)
        .when(s.rlike(_SLASHED), slashed)
        .otherwise(
            F.coalesce(
                F.date_format(_parsed_day(s), "yyyy-MM-dd"),
                F.date_format(_first_date(s, MONTH_FORMATS), "yyyy-MM"),
            )
        )
    )


def coarsen_birth_date(c: Column | str) -> Column:
    """Birth date cut to month or year precision; never holds a day.  Expects stripped text."""
    s = F.nullif(c if not isinstance(c, str) else F.col(c), F.lit(""))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s.rlike(_ISO_MONTH) | s.rlike(_ISO_YEAR), s)
        .when(s.rlike(_ISO_DAY), F.substring(s, 1, 7))
        .otherwise(
            F.date_format(
                F.coalesce(
                    F.when(s.rlike(_SLASHED), F.try_to_date(s, "d/M/yyyy")),
                    _parsed_day(s),
                    _first_date(s, MONTH_FORMATS),
                ),
                "yyyy-MM",
            )
        )
    )


_INSTANT = r"^(\d{4}-\d{2}-\d{2})(?:[Tt ](\d{2}:\d{2})(:\d{2})?([.,]\d+)?\s?(?:[Zz]|([+-]\d{2})(?::?(\d{2}))?)?)?$"


def instant(c: Column | str) -> Column:
    """The instant of an ISO timestamp, in UTC when it names no offset; null when missing or unreadable."""
    part = lambda i, default: F.coalesce(F.nullif(F.regexp_extract(c, _INSTANT, i), F.lit("")), F.lit(default))
    c = F.col(c) if isinstance(c, str) else c
    time = F.concat(part(2, "00:00"), part(3, ":00"), F.replace(part(4, ""), F.lit(","), F.lit(".")))
    text = F.concat(F.regexp_extract(c, _INSTANT, 1), F.lit("T"), time, part(5, "+00"), F.lit(":"), part(6, "00"))
    return F.when(c.rlike(_INSTANT), F.try_to_timestamp(text))


def first_day(date: Column) -> Column:
    """The first day that a normalised date of year, month or day precision allows; null when it names no real day."""
    rest = F.when(F.length(date) == 4, "-01-01").when(F.length(date) == 7, "-01").otherwise("")
    return F.when(date >= "0001", F.try_to_date(F.concat(date, rest), "yyyy-MM-dd"))


def last_day(date: Column) -> Column:
    """The last day that a normalised date of year, month or day precision allows; null when it names no real day."""
    day = first_day(date)
    return F.when(F.length(date) == 4, F.make_date(F.year(day), F.lit(12), F.lit(31))).when(F.length(date) == 7, F.last_day(day)).otherwise(day)
