"""Text renderings of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places tried when rendering a 32-bit float (enough for every float
# of magnitude at least 1e-12; smaller ones fall back to the plain cast).
_MAX_PLACES = 20


def shortest_float_text(col: Column | str) -> Column:
    """The shortest plain decimal that reads back as the same 32-bit float,
    with at least one digit after the point: ``0.0``, ``1.0``, ``0.328125``.

    For each number of decimal places p the value is rounded to p places and
    parsed back as a float; the first p that round-trips wins.  NULL stays
    NULL; NaN, infinities and magnitudes beyond 1e20 use the plain cast.
    """
    c = F.col(col) if isinstance(col, str) else col
    exact = c.cast("double").try_cast("decimal(38,18)")
    chain = None
    for places in range(1, _MAX_PLACES + 1):
        text = F.round(exact, places).cast(f"decimal(38,{places})").cast("string")
        ok = text.try_cast("float") == c
        chain = F.when(ok, text) if chain is None else chain.when(ok, text)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(chain.otherwise(c.cast("string")))
