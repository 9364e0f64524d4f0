"""Text cleaning and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year text: one- or two-digit month and day, four-digit year, nothing else.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# An ISO date at the start of the text, optionally followed by a time of day.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9:.]*(?:Z|[+-][0-9:]+)?)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise(c) -> Column:
    """Remove leading and trailing spaces, then upper-case; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def parse_mdy_date(c) -> Column:
    """Date from M/D/YYYY text naming a real day, else NULL.

    The shape is checked first, so padded text, ISO dates and two-digit years
    are rejected; ``try_to_date`` then rejects days that do not exist.
    """
    c = _col(c)
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def leading_iso_date(c, strict: bool = False) -> Column:
    """The YYYY-MM-DD date at the start of the text; a following time is ignored.

    With ``strict`` a non-NULL value that is not such a date fails the job,
    as a load into a DATE column would; otherwise it gives NULL.
    """
    c = _col(c)
    head = F.substring(c, 1, 10)
    if not strict:
        return F.when(c.rlike(ISO_DATE_PREFIX), F.try_to_date(head, "yyyy-MM-dd"))
    bad = F.raise_error(F.concat(F.lit("not a date: "), c))
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(c.rlike(ISO_DATE_PREFIX), F.to_date(head, "yyyy-MM-dd"))
            .otherwise(bad.cast("date")))


def hash60(c) -> Column:
    """Portable hash: the first 15 hex digits of the lower-case MD5 of the UTF-8 text.

    It gives the same value in Spark and in any SQL engine with ``md5``, so
    derived order lines are reproducible everywhere.
    """
    return F.conv(F.substring(F.md5(_col(c)), 1, 15), 16, 10).cast("long")


def email_domain(c) -> Column:
    """Text between the first and second '@'; empty without '@', NULL for NULL."""
    return F.split_part(_col(c), F.lit("@"), F.lit(2))


def phone_number(c) -> Column:
    """A phone's text as a whole integer when it is an optional sign and digits."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("long"))


def date_key(c) -> Column:
    """yyyymmdd integer of a date."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
