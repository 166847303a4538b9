"""Join helpers that keep the size of a broadcast side checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a per-file or per-split side may hold before it is joined by shuffle
# instead of by broadcast. Such sides have one row per file (or file split),
# a few short columns, so this bounds the broadcast to tens of megabytes.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when a count shows it under ``max_rows``.

    Beyond the bound the DataFrame is returned unhinted and the join shuffles;
    adaptive execution then splits skewed partitions of the large side.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
