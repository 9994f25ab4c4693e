"""Name comparison helpers for the data-quality reports.

Exact matching is the rule in the ingest job.  These helpers serve only the
reports that look for the same person written in different ways.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's UDF code with the task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normal_form(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", text).lower()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _normal_name_udf(names: pd.Series) -> pd.Series:
    return names.map(_normal_form, na_action="ignore")


def normal_name(name: Column) -> Column:
    """NFC form, lower-cased by the Unicode default mapping, trimmed, inner white space collapsed.

    Spark has no Unicode normalisation function, so this is a vectorised
    pandas UDF (Arrow batches); it is a per-row helper with no state.
    """
    return _normal_name_udf(name)


def single_deletions(name: Column) -> Column:
    """Every string made by deleting one code point from ``name``, as an array.

    Two names at edit distance one share an entry of this set or one name is
    in the other's set (the symmetric-delete method), so near-duplicate
    candidates come from an equi-join instead of comparing all pairs.
    """
    n = F.length(name)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    return F.when(
        n > 0,
        F.transform(
            positions,
            lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)),
        ),
    ).otherwise(F.array())
