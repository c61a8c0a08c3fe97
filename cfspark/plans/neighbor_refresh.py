"""A stored neighbour graph that follows its ratings.

When ratings change, only the neighbours of users with a changed pair are looked
for again, and all other users keep their rows.  A pair changes when one of its two
users has a changed rating row of an item that both rated.  An item that enters or
leaves the popularity band counts as changed whole.  No pair sums are stored, as
there are hundreds of pairs for every edge of the graph.

The graph is bucketed by the user who gets the neighbours, so only the buckets of
these users are written again.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cfspark.functions.numeric import half_up_units
from cfspark.operators.feed import first_deliveries, upsert_ratings
from cfspark.operators.prepare import filter_items_by_popularity
from cfspark.operators.similarity import RANK_DECIMALS, build_neighbors
from cfspark.plans.feed import VALID_EVENTS_SQL
from cfspark.plans.neighbors import NEIGHBORS_RAW_TOP25_SQL
from cfspark.plans.workspace import fresh_dir
from cfspark.schemas import NEIGHBORS, RATING_EVENTS, RATINGS
from cfspark.sources.bucketed import BucketedTable
from cfspark.sources.files import read_ratings_csv, write_csv, write_neighbors_csv, write_ratings_csv
from cfspark.sources.tables import read_table


def users_with_changed_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """The users u with a pair u < v whose shared rows differ between the banded ratings ``old`` and ``new``.

    Among them may be a few whose pairs are the same: users with a changed row of
    their own, and those whose row of a changed item is in only one of the tables.
    """
    counted = old.withColumn("change", F.lit(-1)).unionByName(new.withColumn("change", F.lit(1)))
    # The band bounds the rows of an item, so its rows can meet in one task.
    rows = counted.repartition("item_id").groupBy("item_id", "user_id", "rating").agg(F.sum("change").alias("change"))
    changed = F.when(F.col("change") != 0, F.col("user_id"))
    last_changed = F.max(changed).over(Window.partitionBy("item_id"))
    return rows.withColumn("last_changed", last_changed).filter("user_id <= last_changed").select("user_id").distinct()


@dataclass(frozen=True)
class StoredGraph:
    """A raw co-rated neighbour graph under ``root``."""

    root: str
    lo: int = 50
    hi: int = 1000
    k: int = 25
    buckets: int = 64

    @property
    def graph(self) -> BucketedTable:
        return BucketedTable(f"{self.root}/graph", NEIGHBORS, f"pmod(xxhash64(user1), {self.buckets})")

    def _neighbors(self, ratings: DataFrame, users: DataFrame = None) -> DataFrame:
        found = build_neighbors(ratings, "corated", self.lo, self.hi, self.k, users=users)
        return found.select("user1", "user2", "similarity")

    def build(self, ratings: DataFrame) -> None:
        """Build the graph from scratch, unless it exists."""
        self.graph.rewrite(ratings.sparkSession, 0, list(range(self.buckets)), lambda _: self._neighbors(ratings))

    def refresh(self, old: DataFrame, new: DataFrame) -> None:
        """Bring the graph from the ratings ``old``, which it follows from, to ``new``."""
        spark = old.sparkSession
        banded = (filter_items_by_popularity(ratings, self.lo, self.hi) for ratings in (old, new))
        users = users_with_changed_pairs(*banded).persist()
        user1 = users.withColumnRenamed("user_id", "user1")

        def search(stored: DataFrame) -> DataFrame:
            return stored.join(user1, "user1", "left_anti").unionByName(self._neighbors(new, users))

        self.graph.rewrite(spark, self.graph.version(spark) + 1, self.graph.buckets_of(user1), search)
        users.unpersist()


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per edge of either graph: both similarities and ``change`` (added,
    dropped, changed from the sixth decimal on, or kept)."""
    before = old.select("user1", "user2", F.col("similarity").alias("old_similarity"), F.lit(True).alias("was"))
    after = new.select("user1", "user2", F.col("similarity").alias("new_similarity"), F.lit(True).alias("is"))
    same = half_up_units("old_similarity", RANK_DECIMALS).eqNullSafe(half_up_units("new_similarity", RANK_DECIMALS))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "dropped").when(same, "kept").otherwise("changed")
    return before.join(after, ["user1", "user2"], "full_outer").select(
        "user1", "user2", "old_similarity", "new_similarity", change.alias("change")
    )


def refresh_neighbors_after_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the stored raw top-25 graph changes when the feed is merged into the ratings."""
    ratings = read_table(spark, tables_dir, "ratings")
    stored = StoredGraph(fresh_dir(spark, "neighbor-graph"))
    stored.build(ratings)
    old = stored.graph.read(spark)
    # Stored once, as the refresh reads the merged ratings several times.
    merged = fresh_dir(spark, "merged-ratings")
    upsert_ratings(ratings, first_deliveries(read_table(spark, tables_dir, "rating_events"))).write.parquet(merged)
    stored.refresh(ratings, spark.read.schema(RATINGS).parquet(merged))
    return graph_changes(old, stored.graph.read(spark))


def run_refresh_neighbors_job(
    spark: SparkSession,
    ratings_path: str,
    events_path: str,
    graph_root: str,
    merged_out: str,
    neighbors_out: str,
    changes_out: str,
    lo: int = 50,
    hi: int = 1000,
    k: int = 25,
) -> None:
    """Merge feed events (parquet) into a ratings CSV and update the graph stored under ``graph_root``.

    Writes the merged ratings, the graph and its changes as CSV, each replacing
    earlier output.  ``ratings_path`` holds the ratings that the stored graph
    follows from; the first run builds it.  The next run starts from ``merged_out``.
    """
    ratings = read_ratings_csv(spark, ratings_path)
    stored = StoredGraph(graph_root, lo, hi, k)
    stored.build(ratings)
    old = stored.graph.read(spark)
    events = spark.read.schema(RATING_EVENTS).parquet(events_path)
    write_ratings_csv(upsert_ratings(ratings, first_deliveries(events)), merged_out)
    stored.refresh(ratings, read_ratings_csv(spark, merged_out))
    new = stored.graph.read(spark)
    write_neighbors_csv(new, neighbors_out)
    write_csv(graph_changes(old, new), changes_out)


REFRESH_NEIGHBORS_AFTER_FEED_SQL = (
    VALID_EVENTS_SQL
    + """,
latest AS (
  SELECT UserID AS user_id, ItemID AS item_id, arg_max(Rating, (rated_at, event_id)) AS rating
  FROM valid WHERE Rating BETWEEN 0 AND 100 GROUP BY 1, 2
),
merged AS (
  SELECT user_id, item_id, rating FROM ratings ANTI JOIN latest USING (user_id, item_id)
  UNION ALL SELECT * FROM latest
),
old_graph AS ("""
    + NEIGHBORS_RAW_TOP25_SQL
    + "),\nnew_graph AS ("
    + NEIGHBORS_RAW_TOP25_SQL.replace("FROM ratings", "FROM merged")
    + """)
SELECT user1, user2, o.similarity AS old_similarity, n.similarity AS new_similarity,
       CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'dropped'
            WHEN round(o.similarity, 6) IS DISTINCT FROM round(n.similarity, 6) THEN 'changed' ELSE 'kept' END AS change
FROM (SELECT *, 1 AS present FROM old_graph) o FULL JOIN (SELECT *, 1 AS present FROM new_graph) n USING (user1, user2)
"""
)
