"""Date handling for booking dates, which arrive as free text.

The booking feed is meant to carry ``yyyy-MM-dd`` text but also holds
unpadded, slashed, day-first, placeholder and impossible dates. Every parser
here returns null instead of failing, so one bad row never stops a job even
with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A "readable" date: 4-digit year, 1-2 digit month and 1-2 digit day joined by '-'.
READABLE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# The strict ISO shape: 4-2-2 digits.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_date(c: Column | str) -> Column:
    """The calendar date named by ``yyyy-M-d`` text, else null.

    '2017-3-5' and '2017-03-05' are the same day; '2017/03/05', '2017-02-30',
    'TBA' and null give null.
    """
    c = _col(c)
    return F.when(c.rlike(READABLE_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def iso_strict_date(c: Column | str) -> Column:
    """The date named by zero-padded ``yyyy-MM-dd`` text, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def month_from_characters(c: Column | str) -> Column:
    """Characters 6-7 of the date text as a SMALLINT, null when not a number.

    This is how the monthly traffic report reads a month: '2017/03/05' gives 3,
    '05-03-2017' gives -2 and '2017-3-05' gives null. The value is not range
    checked, so '2018-13-01' gives 13.
    """
    return F.substring(_col(c), 6, 2).try_cast("smallint")


def month_from_split(c: Column | str) -> Column:
    """The second '-'-separated piece of the date text as a SMALLINT.

    '2017-3-05' gives 3, '05-03-2017' gives 3 and text without a '-' gives null.
    """
    return F.get(F.split(_col(c), "-"), 1).try_cast("smallint")
