"""Batch queries over the timestamped rating feed: time conversion, duplicate
removal, latest ratings, trends, lateness and the factorisation training table."""

from pyspark.sql import DataFrame, SparkSession

from cfspark.operators import feed
from cfspark.schemas import RATING_EVENTS, RATINGS
from cfspark.sources.files import read_timed_ratings_csv, write_csv
from cfspark.sources.versioned import publish_version, read_current
from cfspark.sources.tables import read_table


def _events(spark, tables_dir):
    return read_table(spark, tables_dir, "rating_events")


def events_to_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time text as Unix seconds, NULL where the text is not a valid time."""
    return feed.to_epoch_seconds(_events(spark, tables_dir)).select("event_id", "arrived_at", "epoch_seconds")


def drop_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows identical in user, item, score and time text counted once."""
    return feed.drop_duplicate_events(_events(spark, tables_dir))


def keep_last_event_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent rating of each user and item."""
    return feed.keep_last_event_rating(_events(spark, tables_dir))


def user_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One item-to-score map per user from the latest score of each item."""
    return feed.user_vectors(_events(spark, tables_dir))


def clean_timed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned training table of the factorisation job."""
    return feed.clean_timed_ratings(_events(spark, tables_dir))


def run_clean_timed_ratings_job(spark: SparkSession, input_path: str, output_path: str, more_than: int = 5) -> None:
    """Read the timestamped ratings CSV and write the cleaned training table."""
    write_csv(feed.clean_timed_ratings(read_timed_ratings_csv(spark, input_path), more_than=more_than), output_path)


def rating_trends_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct users and mean score per UTC month of the event time."""
    return feed.rating_trends(_events(spark, tables_dir))


def user_rating_trends_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and month: ratings, distinct items and mean score."""
    return feed.rating_trends(_events(spark, tables_dir), by_user=True).select(
        "user_id", "period", "n_ratings", "n_items", "avg_rating"
    )


def rating_trends_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct users and mean score per UTC day, week, month and year."""
    return feed.rating_trends_calendar(_events(spark, tables_dir))


def user_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new users who rate again in each later month."""
    return feed.user_retention(_events(spark, tables_dir))


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last rating time, events and active days per user."""
    return feed.user_activity_span(_events(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events arrive, per month of the event."""
    return feed.late_arrival_report(_events(spark, tables_dir))


def upsert_events_into_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings table with the latest valid feed rating of each key merged in."""
    return feed.upsert_ratings(read_table(spark, tables_dir, "ratings"), _events(spark, tables_dir))


def run_upsert_job(spark: SparkSession, ratings_root: str, events_path: str) -> str:
    """Merge feed events (parquet files) into a versioned ratings table.

    The merged table is published as a new version, so readers switch from
    the old table to the new one at once; a rerun of the same merge publishes
    the same rows again.  Returns the new version's path.
    """
    ratings = read_current(spark, ratings_root, RATINGS)
    events = spark.read.schema(RATING_EVENTS).parquet(events_path)
    return publish_version(feed.upsert_ratings(ratings, events), ratings_root)


VALID_EVENTS_SQL = """
WITH first AS (
  SELECT event_id, UserID, ItemID, Rating, Timestamp, arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) AS delivery FROM rating_events
  ) WHERE delivery = 1
),
timed AS (
  SELECT *, CASE WHEN regexp_matches(trim(Timestamp, ' \t\r\n'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(trim(Timestamp, ' \t\r\n'), '%Y-%m-%d %H:%M:%S') END AS rated_at
  FROM first
),
valid AS (SELECT *, date_trunc('month', rated_at) AS period FROM timed WHERE rated_at IS NOT NULL)"""

RATING_TRENDS_MONTHLY_SQL = VALID_EVENTS_SQL + """
SELECT period, count(*) AS n_ratings, count(DISTINCT UserID) AS n_users,
       avg(CASE WHEN Rating BETWEEN 0 AND 100 THEN Rating END) AS avg_rating
FROM valid GROUP BY period
"""

USER_RATING_TRENDS_MONTHLY_SQL = VALID_EVENTS_SQL + """
SELECT UserID AS user_id, period, count(*) AS n_ratings, count(DISTINCT ItemID) AS n_items,
       avg(CASE WHEN Rating BETWEEN 0 AND 100 THEN Rating END) AS avg_rating
FROM valid GROUP BY 1, 2
"""

RATING_TRENDS_CALENDAR_SQL = VALID_EVENTS_SQL + """
SELECT grain, date_trunc(grain, rated_at) AS period, count(*) AS n_ratings, count(DISTINCT UserID) AS n_users,
       avg(CASE WHEN Rating BETWEEN 0 AND 100 THEN Rating END) AS avg_rating
FROM valid, (VALUES ('day'), ('week'), ('month'), ('year')) grains(grain) GROUP BY 1, 2
"""

USER_RETENTION_BY_COHORT_SQL = VALID_EVENTS_SQL + """,
firsts AS (SELECT UserID, min(period) AS cohort FROM valid GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM firsts GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, period) AS INT) AS months_since, any_value(cohort_users) AS cohort_users,
       count(DISTINCT UserID) AS active_users, count(DISTINCT UserID) / any_value(cohort_users) AS retention
FROM valid JOIN firsts USING (UserID) JOIN sizes USING (cohort) GROUP BY 1, 2
"""

USER_ACTIVITY_SPAN_SQL = VALID_EVENTS_SQL + """
SELECT UserID AS user_id, count(*) AS n_events, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       count(DISTINCT CAST(rated_at AS DATE)) AS active_days
FROM valid GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = VALID_EVENTS_SQL + """,
d AS (SELECT period, CAST(floor(epoch_us(CAST(arrived_at AS TIMESTAMP)) / 1000000.0) AS BIGINT)
                     - CAST(epoch(rated_at) AS BIGINT) AS delay FROM valid)
SELECT period, count(*) AS n_events, count(*) FILTER (WHERE delay > 86400) AS n_late_1d,
       count(*) FILTER (WHERE delay > 2592000) AS n_late_30d, max(delay) AS max_delay_seconds
FROM d GROUP BY period
"""

EVENTS_TO_EPOCH_SECONDS_SQL = """
SELECT event_id, arrived_at,
  CAST(epoch(CASE WHEN regexp_matches(trim(Timestamp, ' \t\r\n'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN try_strptime(trim(Timestamp, ' \t\r\n'), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS epoch_seconds
FROM rating_events
"""

DROP_DUPLICATE_EVENTS_SQL = "SELECT DISTINCT UserID, ItemID, Rating, Timestamp FROM rating_events"

_LAST_EVENT_SQL = """
WITH first AS (
  SELECT event_id, UserID, ItemID, Rating, Timestamp, arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) AS delivery FROM rating_events
  ) WHERE delivery = 1
),
timed AS (
  SELECT *, CASE WHEN regexp_matches(trim(Timestamp, ' \t\r\n'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(trim(Timestamp, ' \t\r\n'), '%Y-%m-%d %H:%M:%S') END AS rated_at
  FROM first
),
last AS (
  SELECT UserID AS user_id, ItemID AS item_id, Rating AS rating, rated_at, event_id FROM (
    SELECT *, row_number() OVER (PARTITION BY UserID, ItemID
                                 ORDER BY rated_at DESC NULLS LAST, arrived_at DESC, event_id DESC) AS rk
    FROM timed
  ) WHERE rk = 1
)"""

KEEP_LAST_EVENT_RATING_SQL = _LAST_EVENT_SQL + "\nSELECT * FROM last\n"

USER_VECTORS_SQL = _LAST_EVENT_SQL + """
SELECT user_id, count(*) AS n_items, map(list(item_id), list(rating)) AS ratings
FROM last WHERE rating IS NOT NULL GROUP BY user_id
"""

_LATEST_VALID_SQL = """
WITH timed AS (
  SELECT *, CASE WHEN regexp_matches(trim(Timestamp, ' \t\r\n'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(trim(Timestamp, ' \t\r\n'), '%Y-%m-%d %H:%M:%S') END AS rated_at
  FROM rating_events
),
latest AS (
  SELECT UserID AS user_id, ItemID AS item_id, Rating AS rating FROM (
    SELECT *, row_number() OVER (PARTITION BY UserID, ItemID ORDER BY rated_at DESC, event_id DESC) AS rk
    FROM timed WHERE rated_at IS NOT NULL AND Rating BETWEEN 0 AND 100
  ) WHERE rk = 1
)"""

UPSERT_EVENTS_INTO_RATINGS_SQL = _LATEST_VALID_SQL + """
SELECT r.user_id, r.item_id, r.rating FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id = r.user_id AND l.item_id = r.item_id)
UNION ALL SELECT user_id, item_id, rating FROM latest
"""

CLEAN_TIMED_RATINGS_SQL = """
WITH c AS (
  SELECT DISTINCT UserID, ItemID, Rating / 100.0 AS Rating,
    CAST(epoch(CASE WHEN regexp_matches(trim(Timestamp, ' \t\r\n'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
               THEN try_strptime(trim(Timestamp, ' \t\r\n'), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS Timestamp
  FROM rating_events
),
k AS (SELECT * FROM c WHERE Rating IS NOT NULL)
SELECT * FROM k WHERE UserID IN (SELECT UserID FROM k GROUP BY UserID HAVING count(*) > 5)
"""
