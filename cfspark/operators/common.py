"""Join helpers shared by the operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a small side that is shipped to every task.  Key-only
# tables of this size stay well under a hundred megabytes.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The table is persisted and counted first, so the size is measured, not
    guessed; beyond the bound it is returned unmarked and the join shuffles
    both sides (adaptive execution still splits skewed partitions).
    """
    small = small.persist()
    return F.broadcast(small) if small.count() <= max_rows else small
