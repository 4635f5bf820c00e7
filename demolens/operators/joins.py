"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped to every executor.  Rating and report
# tables grow with the number of apps; beyond this they are shuffle-joined.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only when it has at most ``max_rows`` rows.

    The count runs one job over the small side; above the bound the frame is
    returned unmarked so that the join shuffles both sides (and adaptive
    execution may still convert it once it sees the real sizes).
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
