"""Column helpers for monthly period codes and ISO dates.

A period code is ``YYYYMmm`` with a zero-padded month, for example ``1996M01``.
Because codes are zero-padded, comparing them as text orders them in time,
which is what inclusive regime ranges rely on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the absolute end of the text: Java's $ would also match
# before a final line break, letting "1996M01\n" pass as a valid code.
STRICT_PERIOD_PATTERN = r"^[0-9]{4}M(0[1-9]|1[0-2])\z"
STRICT_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(text: Column | str) -> Column:
    """Remove outer white space (spaces, tabs, line breaks), not only spaces as ``trim`` does."""
    return F.btrim(_col(text), F.lit(" \t\n\x0b\f\r"))


def normalise_period(raw: Column | str) -> Column:
    """Trim outer white space and upper-case; NULL when the result is not ``YYYYMmm``."""
    cleaned = F.upper(strip_blanks(raw))
    return F.when(cleaned.rlike(STRICT_PERIOD_PATTERN), cleaned)


def is_strict_period(raw: Column | str) -> Column:
    """True when the text is exactly ``YYYYMmm`` with a month 01-12."""
    return F.coalesce(_col(raw).rlike(STRICT_PERIOD_PATTERN), F.lit(False))


def lenient_period(raw: Column | str) -> Column:
    """Read ``YYYY`` + ``M``/``m`` + one or two month digits, or ``YYYY-MM``.

    Returns the zero-padded code, or NULL when the text does not read or the
    month is outside 1-12.
    """
    t = strip_blanks(raw)
    pattern = r"^([0-9]{4})(?:[Mm]([0-9]{1,2})|-([0-9]{2}))\z"
    year = F.regexp_extract(t, pattern, 1)
    month_text = F.concat(
        F.regexp_extract(t, pattern, 2), F.regexp_extract(t, pattern, 3)
    )
    month = month_text.try_cast("int")
    ok = t.rlike(pattern) & month.between(1, 12)
    return F.when(ok, F.concat(year, F.lit("M"), F.lpad(month.cast("string"), 2, "0")))


def period_to_date(period: Column | str) -> Column:
    """First day of the month of a valid period code (NULL for invalid codes)."""
    p = _col(period)
    return F.when(
        p.rlike(STRICT_PERIOD_PATTERN),
        F.make_date(
            F.substring(p, 1, 4).cast("int"), F.substring(p, 6, 2).cast("int"), F.lit(1)
        ),
    )


def date_to_period(date: Column | str) -> Column:
    """Zero-padded ``YYYYMmm`` code of a date's month."""
    return F.date_format(_col(date), "yyyy'M'MM")


def period_index(period: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1); consecutive months differ by 1."""
    p = _col(period)
    return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 6, 2).cast("int") - 1


def index_to_period(index: Column | str) -> Column:
    """Inverse of :func:`period_index`."""
    i = _col(index)
    year = F.floor(i / 12).cast("int")
    month = (i - year * 12 + 1).cast("int")
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"), F.lit("M"), F.lpad(month.cast("string"), 2, "0")
    )


def strict_iso_date(text: Column | str) -> Column:
    """Parse text written exactly ``YYYY-MM-DD`` as a real calendar date, else NULL."""
    t = _col(text)
    return F.when(
        t.rlike(STRICT_ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd")
    )
