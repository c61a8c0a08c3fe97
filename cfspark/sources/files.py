"""CSV and text files: the interchange formats between the jobs.

All readers take a declared schema; writers replace earlier output and write
in parallel (one part file per task) unless a single file is requested.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.schemas import NEIGHBORS, RATINGS, RECOMMENDATIONS, TIMED_RATINGS_CSV


def _read_csv(spark: SparkSession, path: str, schema, header: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    return spark.read.schema(schema).option("header", header).option("mode", mode).csv(path)


def read_ratings_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Ratings CSV with columns user_id,item_id,rating."""
    return _read_csv(spark, path, RATINGS, header)


def read_timed_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Timestamped ratings CSV with columns UserID,ItemID,Rating,Timestamp."""
    return _read_csv(spark, path, TIMED_RATINGS_CSV)


def read_neighbors_csv(spark: SparkSession, path: str) -> DataFrame:
    """A saved neighbour graph with columns user1,user2,similarity."""
    return _read_csv(spark, path, NEIGHBORS)


def read_recommendations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Saved recommendations with columns user_id,item_id,predicted_score."""
    return _read_csv(spark, path, RECOMMENDATIONS)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write with a header, replacing earlier output.  ``single_file`` funnels
    the rows through one task and is meant for small results only."""
    if single_file:
        df = df.repartition(1)
    df.write.mode("overwrite").option("header", True).csv(path)


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    write_csv(ratings.select("user_id", "item_id", "rating"), path)


def write_neighbors_csv(neighbors: DataFrame, path: str, single_file: bool = False) -> None:
    write_csv(neighbors.select("user1", "user2", "similarity"), path, single_file)


def write_recommendations_csv(recs: DataFrame, path: str) -> None:
    write_csv(recs.select("user_id", "item_id", "predicted_score"), path)


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (headerless), replacing earlier output."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)
