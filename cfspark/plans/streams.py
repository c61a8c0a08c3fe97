"""Streaming queries over a folder of tables: each runs its stream over the
feed table until all available data is processed and returns the resulting
table.  State and outputs go to a fresh folder under the session's shared
checkpoint folder."""

from pyspark.sql import DataFrame, SparkSession

from cfspark.plans.workspace import fresh_dir
from cfspark.sources.tables import table_path
from cfspark.sources.versioned import file_system
from cfspark.streaming import feed_stream as fs

FEED_FILE = "rating_events.parquet"


def _feed(spark: SparkSession, tables_dir: str) -> dict:
    """Where a stream finds the feed table: a folder of files, or one file beside other tables.

    A stream watches the files right in its source folder, so a table stored as
    a folder is the source itself.
    """
    files, path = file_system(spark, table_path(tables_dir, "rating_events"))
    if files.getFileStatus(path).isDirectory():
        return {"source_dir": path.toString()}
    return {"source_dir": tables_dir, "file_glob": FEED_FILE}


def _run(start, spark: SparkSession, tables_dir: str, purpose: str, **options) -> str:
    root = fresh_dir(spark, purpose)
    query = start(spark, state_root=root, **_feed(spark, tables_dir), **options)
    query.awaitTermination()
    return root


def ingest_rating_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-ratings table after streaming the whole feed."""
    return fs.current_ratings(spark, _run(fs.start_ingest, spark, tables_dir, "ingest"))


def stream_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item distinct events and raters after streaming the whole feed."""
    return fs.item_counts(spark, _run(fs.start_item_counts, spark, tables_dir, "item-counts"))


def stream_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ratings, distinct users and mean score by event time."""
    return fs.monthly_trends(spark, _run(fs.start_ingest, spark, tables_dir, "monthly-trends", user_buckets=0))


def stream_dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event with its first delivery and delivery count."""
    return fs.deduplicated_events(spark, _run(fs.start_ingest, spark, tables_dir, "dedupe", user_buckets=0))


def stream_watermarked_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per closed hour of event time."""
    return fs.hourly_counts(spark, _run(fs.start_hourly_counts, spark, tables_dir, "hourly"))


STREAM_ITEM_COUNTS_SQL = """
SELECT ItemID AS item_id, count(DISTINCT event_id) AS n_events, count(DISTINCT UserID) AS n_users
FROM rating_events GROUP BY ItemID
"""

STREAM_DEDUPE_EVENTS_SQL = """
SELECT event_id, UserID, ItemID, Rating, Timestamp, arrived_at AS first_arrived_at, n_deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) AS delivery,
         count(*) OVER (PARTITION BY event_id) AS n_deliveries
  FROM rating_events
) WHERE delivery = 1
"""

INGEST_RATING_EVENTS_STREAM_SQL = """
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) AS delivery FROM rating_events
  ) WHERE delivery = 1
),
timed AS (
  SELECT *, CASE WHEN regexp_matches(trim(Timestamp, ' \t\r\n'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(trim(Timestamp, ' \t\r\n'), '%Y-%m-%d %H:%M:%S') END AS rated_at
  FROM first
)
SELECT user_id, item_id, rating, rated_at, event_id FROM (
  SELECT UserID AS user_id, ItemID AS item_id, Rating AS rating, rated_at, event_id,
         row_number() OVER (PARTITION BY UserID, ItemID ORDER BY rated_at DESC, event_id DESC) AS rk
  FROM timed WHERE rated_at IS NOT NULL AND Rating BETWEEN 0 AND 100
) WHERE rk = 1
"""
