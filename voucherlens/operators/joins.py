"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a side that may be broadcast by hint. Master lists such
# as stores and the voucher catalogue are a few hundred rows.
DIMENSION_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The count stops after ``max_rows + 1`` rows, so checking a large table does
    not scan it in full. A side over ``max_rows`` is returned unmarked, so Spark
    falls back to a shuffle join (or to AQE's own runtime broadcast when its
    measured size is small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
