"""Read raw text files as numbered lines, in parallel.

A rating line of a block log does not name its user, so the parsers need each
line's position in its file.  Reading whole files, or numbering all lines in
one global window, would put a whole file on one task.  Instead each file
split is read by its own task and its lines are numbered inside the split.  The
numbered lines are written once to the session's checkpoint folder; a small
table with one row per split, made from those same rows, supplies each split's
line offset.  Reading the files a second time could cut them elsewhere.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cfspark.plans.workspace import fresh_dir


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as (line_id, file_name, line_no, line).

    ``file_name`` is the file's full path, ``line_no`` counts from 1 within
    the file and ``line_id`` is unique and increases along each file.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    numbered = fresh_dir(spark, "numbered-lines")
    raw.write.parquet(numbered)
    raw = spark.read.schema(raw.schema).parquet(numbered)
    splits = raw.groupBy("file_name", "_split").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["file_name", "_split"]).select(
        F.col("_pos").alias("line_id"),
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
