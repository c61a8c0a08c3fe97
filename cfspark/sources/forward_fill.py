"""Attach to every line of a numbered text the latest marker line above it.

Block logs name the user only in a header line; the rating lines that follow
do not.  Giving each line its header is an as-of join on the line number.  A
window over a whole file would put a whole file (possibly a third of the data)
into one task, so the work is cut into fixed chunks of line numbers:

1. inside each (file, chunk) a bounded window carries the latest marker down;
2. one small row per chunk keeps the chunk's last marker, and a window over
   these summaries (a few rows per file) gives each chunk the marker it
   inherits from earlier chunks, including chunks that contain no marker;
3. the inherited marker fills the lines above the chunk's first marker.

The summary is a partial aggregate in its own branch, so it ships one row per
chunk and task; the input lines are read a second time for it, but only the
columns that find markers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_LINES = 1 << 20


def attach_latest_marker(
    lines: DataFrame,
    marker: str,
    file_col: str = "file_name",
    pos_col: str = "line_no",
    out: str = "current",
    chunk_lines: int = DEFAULT_CHUNK_LINES,
) -> DataFrame:
    """Add column ``out``: the value of struct column ``marker`` on the closest
    line at or above each line in the same file (NULL before the first one).

    ``marker`` must be NULL on lines that are not markers and must be a struct
    whose first field increases with ``pos_col`` (normally the line number),
    so that ``max`` picks the latest marker of a chunk.
    """
    chunked = lines.withColumn("_chunk", F.floor(F.col(pos_col) / F.lit(chunk_lines)))
    within = Window.partitionBy(file_col, "_chunk").orderBy(pos_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = chunked.withColumn("_local", F.last(marker, ignorenulls=True).over(within))

    summary = chunked.groupBy(file_col, "_chunk").agg(F.max(marker).alias("_last"))
    earlier = Window.partitionBy(file_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    inherited = summary.select(
        file_col, "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_inherited")
    )
    return (
        local.join(inherited, [file_col, "_chunk"], "left")
        .withColumn(out, F.coalesce("_local", "_inherited"))
        .drop("_chunk", "_local", "_inherited")
    )
