"""Queries over the ratings table: cleaning steps, statistics and quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.operators import prepare, profiles
from cfspark.operators.similarity import user_norms as norms_of
from cfspark.plans.workspace import shared_root
from cfspark.sources.files import read_ratings_csv, write_csv, write_ratings_csv
from cfspark.sources.tables import read_table


def _ratings(spark, tables_dir):
    return read_table(spark, tables_dir, "ratings")


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per item, the statistic behind the popularity band."""
    return prepare.item_popularity(_ratings(spark, tables_dir))


def filter_items_by_popularity(spark: SparkSession, tables_dir: str, lo: int = 50, hi: int = 1000) -> DataFrame:
    """Rating rows of items with 50 to 1000 rows; hot and rare items dropped whole."""
    return prepare.filter_items_by_popularity(_ratings(spark, tables_dir), lo, hi)


def active_users(spark: SparkSession, tables_dir: str, more_than: int = 5) -> DataFrame:
    """Users with more than five rating rows, with their row counts."""
    return prepare.active_users(_ratings(spark, tables_dir), more_than)


def filter_active_users(spark: SparkSession, tables_dir: str, more_than: int = 5) -> DataFrame:
    """All rating rows of users with more than five rows."""
    return prepare.filter_active_users(_ratings(spark, tables_dir), more_than)


def stable_core_ratings(spark: SparkSession, tables_dir: str, more_than: int = 5, lo: int = 50, hi: int = 1000) -> DataFrame:
    """Rating rows left when the activity filter and the popularity band hold together."""
    shared_root(spark)
    return prepare.stable_core(_ratings(spark, tables_dir), more_than, lo, hi)


def normalize_ratings(spark: SparkSession, tables_dir: str, scale: float = 100.0) -> DataFrame:
    """Scores divided by 100, not clamped."""
    return prepare.normalize_ratings(_ratings(spark, tables_dir), scale)


def replicate_ratings(spark: SparkSession, tables_dir: str, copies: int = 2) -> DataFrame:
    """The ratings table appended to itself, for scaling runs."""
    return prepare.replicate_ratings(_ratings(spark, tables_dir), copies)


def quarantine_invalid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose score is a whole number in [0, 100]; see :func:`run_quarantine_ratings_job`
    for the job that also writes the rejected rows with their reason."""
    return prepare.valid_ratings(_ratings(spark, tables_dir))


def run_quarantine_ratings_job(spark: SparkSession, ratings_path: str, valid_out: str, quarantine_out: str) -> None:
    """Split a ratings CSV into valid rows and a quarantine table with reasons."""
    ratings = read_ratings_csv(spark, ratings_path)
    write_ratings_csv(prepare.valid_ratings(ratings), valid_out)
    write_csv(prepare.invalid_ratings(ratings), quarantine_out)


def user_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's mean score, the value used to centre ratings."""
    return profiles.user_means(_ratings(spark, tables_dir))


def center_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating minus its user's mean."""
    return profiles.center_ratings(_ratings(spark, tables_dir))


def user_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each user's whole rating vector."""
    return norms_of(_ratings(spark, tables_dir))


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, items, missing scores, mean, range, length and constancy per user."""
    return profiles.user_profile(_ratings(spark, tables_dir))


def item_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, raters, mean score and band membership per item."""
    return profiles.item_profile(_ratings(spark, tables_dir))


def item_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the popularity band keeps and how many pair rows the self-join emits."""
    return profiles.item_band_summary(_ratings(spark, tables_dir))


def rating_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per score value and their share."""
    return profiles.rating_value_histogram(_ratings(spark, tables_dir))


def ratings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: missing scores, repeated rows and keys, ids and skew."""
    return profiles.ratings_quality_report(_ratings(spark, tables_dir))


def run_clean_ratings_job(spark: SparkSession, ratings_path: str, output_path: str, more_than: int = 5) -> None:
    """Normalise scores to 0-1, drop repeated rows and keep active users."""
    ratings = prepare.drop_duplicate_rows(prepare.normalize_ratings(read_ratings_csv(spark, ratings_path)))
    write_ratings_csv(prepare.filter_active_users(ratings.filter(F.col("rating").isNotNull()), more_than), output_path)


ITEM_POPULARITY_SQL = "SELECT item_id, count(*) AS user_count FROM ratings GROUP BY item_id"

FILTER_ITEMS_BY_POPULARITY_SQL = """
SELECT r.user_id, r.item_id, r.rating FROM ratings r
JOIN (SELECT item_id, count(*) AS c FROM ratings GROUP BY item_id) i ON r.item_id = i.item_id
WHERE i.c BETWEEN 50 AND 1000
"""

ACTIVE_USERS_SQL = "SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id HAVING count(*) > 5"

FILTER_ACTIVE_USERS_SQL = """
SELECT user_id, item_id, rating FROM ratings
WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) > 5)
"""

NORMALIZE_RATINGS_SQL = "SELECT user_id, item_id, rating / 100.0 AS rating FROM ratings"

REPLICATE_RATINGS_SQL = "SELECT user_id, item_id, rating FROM ratings UNION ALL SELECT user_id, item_id, rating FROM ratings"

QUARANTINE_INVALID_RATINGS_SQL = """
SELECT user_id, item_id, rating FROM ratings
WHERE rating IS NOT NULL AND rating = floor(rating) AND rating BETWEEN 0 AND 100
"""

USER_MEANS_SQL = "SELECT user_id, avg(rating) AS avg_rating FROM ratings GROUP BY user_id"

CENTER_RATINGS_SQL = """
SELECT r.user_id, r.item_id, r.rating - m.m AS centered_rating
FROM ratings r JOIN (SELECT user_id, avg(rating) AS m FROM ratings GROUP BY user_id) m ON r.user_id = m.user_id
"""

USER_NORMS_SQL = "SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM ratings GROUP BY user_id"

USER_PROFILE_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (WHERE rating IS NULL) AS n_null,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       sqrt(sum(rating * rating)) AS norm, coalesce(min(rating) = max(rating), false) AS constant
FROM ratings GROUP BY user_id
"""

ITEM_PROFILE_SQL = """
SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       count(*) BETWEEN 50 AND 1000 AS in_band
FROM ratings GROUP BY item_id
"""

ITEM_BAND_SUMMARY_SQL = """
WITH c AS (SELECT item_id, count(*) AS c FROM ratings GROUP BY item_id),
p AS (
  SELECT a.item_id, count(*) AS pairs FROM ratings a JOIN ratings b
    ON a.item_id = b.item_id AND a.user_id < b.user_id
  WHERE a.item_id IN (SELECT item_id FROM c WHERE c BETWEEN 50 AND 1000)
  GROUP BY 1
)
SELECT count(*) FILTER (WHERE c < 50) AS items_below,
       count(*) FILTER (WHERE c BETWEEN 50 AND 1000) AS items_in_band,
       count(*) FILTER (WHERE c > 1000) AS items_above,
       CAST(coalesce(sum(c) FILTER (WHERE c BETWEEN 50 AND 1000), 0) AS BIGINT) AS rows_in_band,
       CAST((SELECT coalesce(sum(pairs), 0) FROM p) AS BIGINT) AS pair_rows
FROM c
"""

RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""

RATINGS_QUALITY_REPORT_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NULL) AS n_null_scores,
       count(*) FILTER (WHERE rating IS NOT NULL AND (rating <> floor(rating) OR rating < 0 OR rating > 100))
         AS n_invalid_scores,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating FROM ratings)) AS n_repeated_rows,
       (SELECT count(*) FROM (SELECT user_id, item_id FROM ratings GROUP BY 1, 2 HAVING count(*) > 1))
         AS n_repeated_keys,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM ratings GROUP BY item_id)) / count(*) AS top_item_share
FROM ratings
"""
