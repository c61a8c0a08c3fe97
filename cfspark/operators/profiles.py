"""Per-user and per-item statistics and data-quality summaries of ratings."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cfspark.operators.prepare import classify_ratings, item_popularity


def user_means(ratings: DataFrame) -> DataFrame:
    """Mean of each user's non-NULL scores (NULL when all are NULL)."""
    return ratings.groupBy("user_id").agg(F.avg("rating").alias("avg_rating"))


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Each rating minus its user's mean, one row per input row."""
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("_mean"))
    return ratings.join(means, "user_id").select(
        "user_id", "item_id", (F.col("rating") - F.col("_mean")).alias("centered_rating")
    )


def user_profile(ratings: DataFrame) -> DataFrame:
    """Rows, distinct items, NULL scores, mean, range, vector length and
    whether all of a user's scores are equal (its centred norm is then zero)."""
    r = F.col("rating")
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_if(r.isNull()).alias("n_null"),
        F.avg(r).alias("avg_rating"),
        F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"),
        F.sqrt(F.sum(r * r)).alias("norm"),
        F.coalesce(F.min(r) == F.max(r), F.lit(False)).alias("constant"),
    )


def item_profile(ratings: DataFrame, lo: int = 50, hi: int = 1000) -> DataFrame:
    """Rows, distinct raters, mean score and popularity-band membership per item."""
    return (
        ratings.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("avg_rating"),
        )
        .withColumn("in_band", F.col("n_rows").between(lo, hi))
    )


def item_band_summary(ratings: DataFrame, lo: int = 50, hi: int = 1000) -> DataFrame:
    """What a popularity band keeps and how many rows the co-rating join emits.

    ``pair_rows`` counts, per in-band item, the pairs of its rows whose users
    differ: all pairs minus the pairs inside each user's own rows.
    """
    per_user = ratings.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("m"))
    per_item = per_user.groupBy("item_id").agg(
        F.sum("m").alias("c"), F.sum(F.col("m") * (F.col("m") - 1) / 2).alias("same_user_pairs")
    )
    c = F.col("c")
    in_band = c.between(lo, hi)
    pairs = (c * (c - 1) / 2 - F.col("same_user_pairs")).cast("long")
    return per_item.agg(
        F.count_if(c < lo).alias("items_below"),
        F.count_if(in_band).alias("items_in_band"),
        F.count_if(c > hi).alias("items_above"),
        F.coalesce(F.sum(F.when(in_band, c)), F.lit(0)).cast("long").alias("rows_in_band"),
        F.coalesce(F.sum(F.when(in_band, pairs)), F.lit(0)).cast("long").alias("pair_rows"),
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per score value (NULL scores in one row) and their share of all rows.

    The total comes from a window over the aggregated histogram, which has
    one row per distinct score, never over the rating rows themselves.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("rating", "n_rows", (F.col("n_rows") / total).alias("share"))


#: Ratings of one task of the quality report, and the most tasks, up to which Spark deals rows out without holding them.
REPORT_ROWS, REPORT_TASKS = 500_000, 200


def ratings_quality_report(ratings: DataFrame) -> DataFrame:
    """One row describing how dirty a ratings table is.

    Nearly every key is new, so a sum before the shuffle would hold all rows of
    an input file.  Rows are dealt out by key instead, to tasks of bounded size.
    Rows are first collapsed to distinct (user, item, rating) with their
    multiplicity, then to keys; item row counts travel in the same union so
    the final figures come from a single global aggregate.
    """
    tasks = min(max(math.ceil(ratings.count() / REPORT_ROWS), 1), REPORT_TASKS)
    classified = classify_ratings(ratings.repartition(tasks, "user_id", "item_id"))
    per_row = classified.groupBy("user_id", "item_id", "rating", "reason").agg(F.count(F.lit(1)).alias("m"))
    per_key = per_row.groupBy("user_id", "item_id").agg(
        F.sum("m").alias("n"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("rating").isNull(), F.col("m"))).alias("n_null"),
        F.sum(F.when(F.col("reason").isin("not_whole", "out_of_range"), F.col("m"))).alias("n_invalid"),
    ).withColumn("item_rows", F.lit(None).cast("long"))
    per_item = item_popularity(ratings).select(
        F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("long").alias("item_id"),
        F.lit(None).cast("long").alias("n"),
        F.lit(None).cast("long").alias("distinct_rows"),
        F.lit(None).cast("long").alias("n_null"),
        F.lit(None).cast("long").alias("n_invalid"),
        F.col("user_count").alias("item_rows"),
    )
    both = per_key.unionByName(per_item)
    n_rows = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    return both.agg(
        n_rows.alias("n_rows"),
        F.coalesce(F.sum("n_null"), F.lit(0)).cast("long").alias("n_null_scores"),
        F.coalesce(F.sum("n_invalid"), F.lit(0)).cast("long").alias("n_invalid_scores"),
        (n_rows - F.coalesce(F.sum("distinct_rows"), F.lit(0))).cast("long").alias("n_repeated_rows"),
        F.count_if(F.col("n") > 1).alias("n_repeated_keys"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        (F.max("item_rows") / n_rows).alias("top_item_share"),
    )
