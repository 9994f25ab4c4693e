"""Strict calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four ASCII digits, a dash, two digits, a dash and two digits.
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """``text`` read as a real Gregorian ``yyyy-MM-dd`` date, else null.

    ``try_to_date`` alone accepts unpadded parts such as ``1990-2-3``, so the
    shape is checked first; the parser then rejects impossible days such as
    ``1990-02-30``.
    """
    return F.when(text.rlike(_ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def iso_date_text(date: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(date, "yyyy-MM-dd")
