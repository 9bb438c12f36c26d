"""Text and number formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim every kind of white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def ws_tokens(c) -> Column:
    """Split a line into tokens on runs of white space, ignoring the ends."""
    return F.split(strip_ws(c), r"\s+")


def name_key(c) -> Column:
    """Names are matched and grouped without regard to case."""
    return F.lower(col_of(c))


def joined_sorted(values) -> Column:
    """Sort a list in binary order and join it with comma and space."""
    return F.array_join(F.array_sort(col_of(values)), ", ")


def int_div(numerator, denominator) -> Column:
    """Integer division truncated toward zero (SQL ``div``); null for a zero divisor."""
    return F.call_function("div", col_of(numerator), F.nullif(col_of(denominator), F.lit(0)))


def truncated_pct(numerator, denominator) -> Column:
    """``numerator * 100 / denominator`` truncated to one decimal, as decimal(4,1).

    Null when the denominator is zero or either side is null.  The division is
    done on integers, so no rounding can creep in.
    """
    num = col_of(numerator).cast("decimal(38,0)") * F.lit(1000).cast("decimal(38,0)")
    den = col_of(denominator).cast("decimal(38,0)")
    tenths = F.call_function("div", num, F.nullif(den, F.lit(0).cast("decimal(38,0)")))
    return (tenths.cast("decimal(20,0)") / F.lit(10)).try_cast("decimal(4,1)")


# Units of the readable byte size, each 1024 times the previous.
BYTE_UNITS = ["KB", "MB", "GB", "TB", "PB"]


def readable_bytes(c) -> Column:
    """Readable byte size: base 1024, three significant digits, truncated.

    Below 1024 the number and `` bytes``; 568956 gives ``555 KB`` and 1.5 GiB
    ``1.50 GB``.  Values of 1000 to 1023 in a unit stay whole numbers in it.
    """
    v = col_of(c).cast("decimal(38,0)")
    expr = None
    # choose the largest unit whose size is at most the value (capped at PB)
    for k in range(len(BYTE_UNITS), 0, -1):
        unit_size = F.lit(1024 ** k).cast("decimal(38,0)")
        hundredths = F.call_function("div", v * F.lit(100).cast("decimal(38,0)"), unit_size)
        text = (
            F.when(hundredths >= 10000, F.floor(hundredths / 100).cast("string"))
            .when(
                hundredths >= 1000,
                F.concat(F.floor(hundredths / 1000).cast("string"), F.lit("."),
                         F.floor(F.pmod(hundredths, F.lit(1000)) / 100).cast("string")),
            )
            .otherwise(
                F.concat(F.floor(hundredths / 100).cast("string"), F.lit("."),
                         F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0"))
            )
        )
        labelled = F.concat(text, F.lit(" " + BYTE_UNITS[k - 1]))
        cond = v >= unit_size
        expr = F.when(cond, labelled) if expr is None else expr.when(cond, labelled)
    return expr.otherwise(F.concat(v.cast("string"), F.lit(" bytes")))
