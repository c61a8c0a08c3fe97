"""Cleaning and filtering of rating tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfspark.operators.common import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def normalize_ratings(ratings: DataFrame, scale: float = 100.0, column: str = "rating") -> DataFrame:
    """Divide scores by ``scale`` without clamping; NULL stays NULL."""
    return ratings.withColumn(column, F.col(column) / F.lit(float(scale)))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in all columns (NULL equals NULL); re-ratings survive."""
    return df.dropDuplicates()


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Rows per item (repeats and NULL scores included) as ``user_count``."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("user_count"))


def filter_items_by_popularity(
    ratings: DataFrame, lo: int = 50, hi: int = 1000, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Keep the rating rows of items whose row count lies in [lo, hi].

    Items above ``hi`` (the hot items) are dropped whole.  The in-band item
    list has one row per item; it is broadcast when measured small enough,
    so the hot item's rows are dropped where they are read instead of being
    shuffled to one task first.
    """
    band = item_popularity(ratings).filter(F.col("user_count").between(lo, hi)).select("item_id")
    return ratings.join(bounded_broadcast(band, max_broadcast_rows), "item_id", "left_semi").select(
        "user_id", "item_id", "rating"
    )


def active_users(ratings: DataFrame, more_than: int = 5, user_col: str = "user_id") -> DataFrame:
    """Users with strictly more than ``more_than`` rows, with ``n_ratings``."""
    return (
        ratings.groupBy(user_col)
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .filter(F.col("n_ratings") > more_than)
    )


def filter_active_users(ratings: DataFrame, more_than: int = 5, user_col: str = "user_id") -> DataFrame:
    """All rows of users with strictly more than ``more_than`` rows, unchanged.

    The per-user counts are pre-aggregated map-side, so a user holding a large
    share of the rows costs one partial count per task, not one hot task.
    """
    counts = active_users(ratings, more_than, user_col).select(user_col)
    return ratings.join(counts, user_col, "left_semi").select(*ratings.columns)


def stable_core(ratings: DataFrame, more_than: int = 5, lo: int = 50, hi: int = 1000) -> DataFrame:
    """The largest set of rows where every user has more than ``more_than`` rows and every item at least ``lo``.

    Items with more than ``hi`` rows are dropped first.  Dropping rare items
    leaves some users with too few rows, and dropping these makes more items
    rare, so both filters are repeated until nothing changes.  The rounds work
    on one row per user and item with its count; each is written to the
    checkpoint folder, so a lost executor costs one round.
    """
    rows = ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    popular = item_popularity(ratings).filter(F.col("user_count") > hi)
    rows = rows.join(popular, "item_id", "left_anti")
    left = None
    while True:
        for key, least in (("item_id", lo), ("user_id", more_than + 1)):
            enough = rows.groupBy(key).agg(F.sum("n").alias("total")).filter(F.col("total") >= least)
            rows = rows.join(enough, key, "left_semi")
        rows = rows.checkpoint()
        before, left = left, rows.count()
        if left == before or not left:
            break
    # Only whole users and items were dropped, so those that are left say which rows stay.
    users, items = rows.select("user_id").distinct(), rows.select("item_id").distinct()
    return ratings.join(items, "item_id", "left_semi").join(users, "user_id", "left_semi").select(ratings.columns)


def replicate_ratings(ratings: DataFrame, copies: int = 2) -> DataFrame:
    """Bag union of the table with itself: every row ``copies`` times."""
    if copies < 1:
        raise ValueError("copies must be at least 1")
    out = ratings
    for _ in range(copies - 1):
        out = out.unionByName(ratings)
    return out


def classify_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for valid scores (whole numbers in [0, 100]),
    else 'null_score', 'not_whole' or 'out_of_range'."""
    r = F.col("rating")
    reason = (
        F.when(r.isNull(), "null_score")
        .when(r.isNaN() | (r != F.floor(r)), "not_whole")
        .when((r < 0) | (r > 100), "out_of_range")
    )
    return ratings.withColumn("reason", reason)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose score follows the source's rule, unchanged."""
    return classify_ratings(ratings).filter(F.col("reason").isNull()).drop("reason")


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that break the score rule, with their ``reason``."""
    return classify_ratings(ratings).filter(F.col("reason").isNotNull())
