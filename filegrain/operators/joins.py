"""The size check before a broadcast.

A side is broadcast only after a bounded count proves it small; beyond the
bound the same join runs as a shuffle join, and adaptive execution may still
pick a broadcast at run time from real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a reference table (catalog, lookups) that may be shipped to every task.
MAX_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows
