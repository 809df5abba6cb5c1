"""Size checks that guard every broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension-like side may have to be broadcast to every task. The driver collects a
# broadcast's rows and builds its hash table, which takes it several times their 100-150 bytes each; this
# keeps it below about 100 MB. Beyond it joins shuffle on their keys instead.
DEFAULT_BROADCAST_ROWS = 100_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting past the limit."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    probe: DataFrame | None = None,
    probe_factor: int = 1,
) -> DataFrame:
    """``df`` marked for broadcast when it is proven to hold at most ``max_rows`` rows.

    ``probe`` is a cheaper table whose row count times ``probe_factor`` bounds the rows of
    ``df`` (for example a raw table counted from file metadata). Beyond the bound the plain
    DataFrame is returned and the join shuffles on its keys, with adaptive execution
    splitting skewed partitions.
    """
    if df.isStreaming:
        return df
    if probe is not None:
        small = probe.count() * probe_factor <= max_rows
    else:
        small = row_count_at_most(df, max_rows)
    return F.broadcast(df) if small else df
