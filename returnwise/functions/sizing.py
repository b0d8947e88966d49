"""Guards for broadcasting: a side is broadcast only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is ever broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1 rows)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    if not fits_broadcast(df, max_rows):
        raise ValueError(f"refusing to broadcast a table of more than {max_rows} rows")
    return F.broadcast(df)
