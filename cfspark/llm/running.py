"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cfspark.llm.storage import stored


def with_running_total(df: DataFrame, key: str | None, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows with the same ``key``.

    Rows are dealt out by ranges of (key, order), so a key that holds most of
    the rows is spread over many tasks; each range's total is then carried to
    the ranges behind it.  ``order`` should tell all rows apart that differ in
    ``value``, or a rerun may swap them.  Rows with a null key form one group.
    """
    group = F.struct(F.col(key).isNull(), F.col(key)) if key else F.lit(0)
    placed = df.withColumn("_group", F.xxhash64(group)).withColumn("_order", F.struct(*order))
    placed = stored(
        placed.repartitionByRange("_group", "_order").withColumn("_range", F.spark_partition_id()), "ranges"
    )
    earlier = (Window.unboundedPreceding, -1)
    totals = placed.groupBy("_group", "_range").agg(F.sum(value).alias("_total"))
    ranges = Window.partitionBy("_group").orderBy("_range").rowsBetween(*earlier)
    totals = totals.select("_group", "_range", F.coalesce(F.sum("_total").over(ranges), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_group", "_range").orderBy("_order").rowsBetween(*earlier)
    return (
        placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(totals, ["_group", "_range"])
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_group", "_order", "_range", "_inside", "_before")
    )
