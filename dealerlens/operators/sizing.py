"""Broadcast only what is proven small.

A lookup side is broadcast only after counting it: the count is a cheap job
on an already reduced table (one row per part, dealer or region) and proves
the bound.  Above the bound the side is left as is, so the planner falls
back to a shuffled join, which adaptive execution can still convert or split
for skewed keys at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 2 million narrow rows: well under the default 8 GB broadcast ceiling
# and small enough to ship to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       bound: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    ``bound`` is an already proven upper bound on the row count (for example
    the row count of the table ``df`` groups); when it is within
    ``max_rows`` no counting job is needed.
    """
    if max_rows <= 0:
        return df
    if bound is not None and bound <= max_rows:
        return F.broadcast(df)
    # limit() keeps the check cheap even when the side turns out to be huge.
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
