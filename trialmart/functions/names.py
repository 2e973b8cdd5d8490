"""Name keys for grouping free-text condition names (Arrow-batched pandas UDFs).

Apply them to distinct names only; Spark aggregates the listings first.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Functions of this module run inside Python workers. Shipping them by value lets
# executors run them without the package installed, as long as PySpark is.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NON_WORD = re.compile(r"[\W_]+", re.UNICODE)


def condition_signature_text(name: str | None) -> str | None:
    """Order-free token key: accents removed, case folded, punctuation ignored.

    'Cancer, Breast', 'breast  cancer' and 'Breast Cancer ' share the key
    'breast cancer'; 'Diabète' and 'Diabete' share 'diabete'.
    """
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()
    tokens = sorted(set(t for t in _NON_WORD.split(plain) if t))
    return " ".join(tokens) if tokens else None


@pandas_udf(StringType())
def condition_signature(names: pd.Series) -> pd.Series:
    return names.map(condition_signature_text, na_action="ignore")
