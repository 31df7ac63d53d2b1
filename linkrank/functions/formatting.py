"""Text forms of results.

Ranks print like Java's ``Double.toString`` with shortest round-trip digits:
plain notation with at least one fractional digit for 0.001 <= |x| < 10^7,
otherwise ``<mantissa>E<exponent>`` such as ``1.220703125E-4``.  Only
bounded outputs (top-k lists) are formatted, through an Arrow-batched UDF.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's functions to Python workers by value, so the UDFs work
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def java_double_text(x: float) -> str:
    """``Double.toString`` layout with Python's shortest round-trip digits."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits, exponent = _shortest_digits(abs(x))
    # value = 0.d1d2d3... * 10^exponent
    if 1e-3 <= abs(x) < 1e7:
        if exponent <= 0:
            text = "0." + "0" * (-exponent) + digits
        elif exponent >= len(digits):
            text = digits + "0" * (exponent - len(digits)) + ".0"
        else:
            text = digits[:exponent] + "." + digits[exponent:]
        return sign + text
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{exponent - 1}"


def _shortest_digits(x: float) -> tuple[str, int]:
    """Significant digits and decimal exponent e with x = 0.digits * 10^e."""
    text = repr(x)
    if "e" in text or "E" in text:
        mant, exp = text.lower().split("e")
        exp_value = int(exp)
    else:
        mant, exp_value = text, 0
    if "." in mant:
        whole, frac = mant.split(".")
    else:
        whole, frac = mant, ""
    digits = (whole + frac).lstrip("0")
    lead_zeros = len(whole + frac) - len((whole + frac).lstrip("0"))
    exponent = len(whole) + exp_value - lead_zeros
    digits = digits.rstrip("0") or "0"
    return digits, exponent


@F.pandas_udf(StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None or pd.isna(v) else java_double_text(float(v)))


def double_text(col: Column) -> Column:
    return _double_text_udf(col)


def ranking_line(title: Column, rank: Column) -> Column:
    """``(title, rank)`` with the title unescaped."""
    return F.concat(F.lit("("), title, F.lit(", "), double_text(rank), F.lit(")"))


def preview_line(src: Column, dsts: Column) -> Column:
    """``PageID <src> links: [<d1>, <d2>]``."""
    return F.concat(
        F.lit("PageID "),
        src.cast("string"),
        F.lit(" links: ["),
        F.array_join(F.transform(dsts, lambda d: d.cast("string")), ", "),
        F.lit("]"),
    )
