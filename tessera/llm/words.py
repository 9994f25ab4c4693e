"""Words of a text, as the corpus jobs count them: runs of anything but ASCII white space."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow text column, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
