"""Text helpers: label joining, percentages and Unicode-aware name normalisation."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Functions of this module run inside Python workers. Shipping them by value lets
# executors run them without the package installed, as long as PySpark is.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def join_labels(values: Column, separator: str = "/") -> Column:
    """Join an array's elements in stored order; NULL for a NULL or empty array.

    NULL elements are skipped. ``concat_ws`` is avoided because it turns a NULL array
    into an empty string.
    """
    return F.nullif(F.array_join(values, separator), F.lit(""))


def percent_half_up(part: Column, total: Column) -> Column:
    """100 * part / total rounded to two decimals, exact halves rounded up.

    Computed in integers (``(20000 * part + total) div (2 * total)`` hundredths) so that
    201 of 20,000 gives exactly 1.01 rather than a binary-rounding artefact.
    """
    part = part.cast("decimal(38,0)")
    total = total.cast("decimal(38,0)")
    numerator = F.lit(20000).cast("decimal(38,0)") * part + total
    hundredths = F.floor(numerator / F.nullif(F.lit(2).cast("decimal(38,0)") * total, F.lit(0)))
    return hundredths.cast("double") / F.lit(100.0)


def _normalize_name(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


@pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """NFC-normalise, trim, collapse inner white space to one space, lower-case.

    Spark has no Unicode normalisation function, so this runs as an Arrow-batched pandas
    UDF. Apply it to distinct names (a dimension), never to every listing.
    """
    return names.map(_normalize_name, na_action="ignore")
