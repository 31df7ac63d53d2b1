"""Match keys for titles and link targets.

A key is the text in Unicode NFC form, without a leading U+FEFF, lower-cased,
with white space and underscores trimmed from both ends and every inner run
of them replaced by one ``_``.  Case, NFC/NFD form, ``_`` versus space and
padding therefore do not change the key.  Spark SQL has no Unicode
normaliser, so NFC runs in an Arrow-batched pandas UDF; everything else is
built-in.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's functions to Python workers by value, so the UDFs work
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEPARATORS = r"[\s\p{Z}_]+"


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def match_key(text: Column) -> Column:
    folded = F.lower(F.regexp_replace(nfc(text), r"^\uFEFF", ""))
    trimmed = F.regexp_replace(folded, r"^[\s\p{Z}_]+|[\s\p{Z}_]+$", "")
    return F.regexp_replace(trimmed, SEPARATORS, "_")
