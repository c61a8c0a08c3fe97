"""Operators on the timestamped rating feed.

The feed is at-least-once: the same event can arrive twice, identically or
with a later ``arrived_at``.  Event times are text and only the exact layout
'yyyy-MM-dd HH:mm:ss' (UTC) is valid.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cfspark.functions.time import utc_day_text, utc_instant, utc_month_start


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``rated_at`` (UTC instant or NULL), ``period`` (its month) and ``day``."""
    return events.select(
        "*",
        utc_instant("Timestamp").alias("rated_at"),
        utc_month_start("Timestamp").alias("period"),
        utc_day_text("Timestamp").alias("day"),
    )


def to_epoch_seconds(events: DataFrame, column: str = "Timestamp", out: str = "epoch_seconds") -> DataFrame:
    """Whole seconds since 1970-01-01 UTC of a valid event time text, else NULL."""
    return events.withColumn(out, F.unix_seconds(utc_instant(column)))


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: all values of its earliest delivery.

    ``min`` of a struct led by ``arrived_at`` is a mergeable aggregate, so a
    hot event id is reduced map-side before the shuffle.
    """
    cols = [c for c in events.columns if c not in ("event_id", "arrived_at")]
    first = F.min(F.struct("arrived_at", *cols)).alias("_first")
    return events.groupBy("event_id").agg(first, F.count(F.lit(1)).alias("n_deliveries")).select(
        "event_id", *[F.col(f"_first.{c}").alias(c) for c in cols], F.col("_first.arrived_at").alias("arrived_at"),
        "n_deliveries",
    )


def valid_event_times(events: DataFrame) -> DataFrame:
    """Distinct events (first delivery) whose event time is valid, with
    rated_at, period and day."""
    return with_event_time(first_deliveries(events)).filter(F.col("rated_at").isNotNull())


def rating_in_range(col: str = "Rating"):
    r = F.col(col)
    return F.when((r >= 0) & (r <= 100), r)


def rating_trends(events: DataFrame, by_user: bool = False) -> DataFrame:
    """Events, distinct users or items, and mean in-range score per UTC month."""
    ev = valid_event_times(events)
    if by_user:
        return ev.groupBy(F.col("UserID").alias("user_id"), "period").agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("ItemID").alias("n_items"),
            F.avg(rating_in_range()).alias("avg_rating"),
        )
    return ev.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("UserID").alias("n_users"),
        F.avg(rating_in_range()).alias("avg_rating"),
    )


def _utc_start(day: Column) -> Column:
    """First instant of a calendar date in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def rating_trends_calendar(events: DataFrame) -> DataFrame:
    """Events, distinct users and mean in-range score per UTC day, week (from
    Monday), month and year: (grain, period, n_ratings, n_users, avg_rating).

    Events are summed per user and day before they are spread over the grains.
    """
    day = F.col("day").cast("date")
    scored = rating_in_range()
    daily = valid_event_times(events).groupBy("UserID", day.alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(scored).alias("total"), F.count(scored).alias("n_scored")
    )
    starts = {"day": F.col("date"), **{grain: F.trunc("date", grain) for grain in ("week", "month", "year")}}
    grains = F.array(*(F.struct(F.lit(grain).alias("grain"), start.alias("start")) for grain, start in starts.items()))
    return (
        daily.select("UserID", "n", "total", "n_scored", F.inline(grains))
        .groupBy("grain", "start")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count_distinct("UserID").alias("n_users"),
            F.try_divide(F.sum("total"), F.sum("n_scored")).alias("avg_rating"),
        )
        .select("grain", _utc_start(F.col("start")).alias("period"), "n_ratings", "n_users", "avg_rating")
    )


def user_retention(events: DataFrame) -> DataFrame:
    """Share of the users of each first-rating month who rate again in later months:
    (cohort, months_since, cohort_users, active_users, retention), UTC months."""
    date = F.col("day").cast("date")
    active = valid_event_times(events).select("UserID", (F.year(date) * 12 + F.month(date) - 1).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("UserID"))
    counts = (
        active.withColumn("first", first)
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Everybody is active in the cohort's own month, so its count is the largest.
    cohort_users = F.max("active_users").over(Window.partitionBy("first"))
    start = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counts.withColumn("cohort_users", cohort_users).select(
        _utc_start(start).alias("cohort"),
        "months_since",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def user_activity_span(events: DataFrame) -> DataFrame:
    """First and last valid event time, distinct events and active UTC days per user."""
    return valid_event_times(events).groupBy(F.col("UserID").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
        F.count_distinct("day").alias("active_days"),
    )


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Delay between event time and first arrival, per month of the event."""
    ev = valid_event_times(events)
    delay = F.floor(
        (F.unix_micros("arrived_at") - F.unix_micros("rated_at")) / F.lit(1_000_000)
    ).cast("long")
    return ev.withColumn("_delay", delay).groupBy("period").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("_delay") > 86400).alias("n_late_1d"),
        F.count_if(F.col("_delay") > 2592000).alias("n_late_30d"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def drop_duplicate_events(events: DataFrame) -> DataFrame:
    """Distinct (UserID, ItemID, Rating, Timestamp); text compared exactly."""
    return events.select("UserID", "ItemID", "Rating", "Timestamp").dropDuplicates()


def _latest_key(rated_at, arrived_at, event_id):
    # rated_at ascending with NULL first, then earliest arrival, then event id.
    return F.struct(
        F.col(rated_at).isNotNull().alias("_has_time"),
        F.col(rated_at).alias("_t"),
        F.col(arrived_at).alias("_a"),
        F.col(event_id).alias("_e"),
    )


def keep_last_event_rating(events: DataFrame) -> DataFrame:
    """The last event of each (user, item): rated_at ascending with NULL first,
    then the event's earliest arrival, then event_id.  No validity filter."""
    ev = with_event_time(first_deliveries(events))
    winner = F.max_by(F.struct("Rating", "rated_at", "event_id"), _latest_key("rated_at", "arrived_at", "event_id"))
    return ev.groupBy(F.col("UserID").alias("user_id"), F.col("ItemID").alias("item_id")).agg(
        winner.alias("_w")
    ).select(
        "user_id",
        "item_id",
        F.col("_w.Rating").alias("rating"),
        F.col("_w.rated_at").alias("rated_at"),
        F.col("_w.event_id").alias("event_id"),
    )


def user_vectors(events: DataFrame) -> DataFrame:
    """One sparse item-to-score map per user from the latest score of each item.

    Keys whose latest score is NULL are left out.  The map of one user is
    built in one task from one entry per distinct item of that user, so its
    size is bounded by the item catalogue, not by the user's row count:
    repeated and re-rated rows are collapsed by the keep-last step first.
    """
    latest = keep_last_event_rating(events).filter(F.col("rating").isNotNull())
    return latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("item_id", "rating")))).alias("ratings"),
    )


def valid_feed_ratings(events: DataFrame) -> DataFrame:
    """Events with a valid time and a score in [0, 100]."""
    ev = with_event_time(events)
    r = F.col("Rating")
    return ev.filter(F.col("rated_at").isNotNull() & r.isNotNull() & (r >= 0) & (r <= 100))


def latest_valid_ratings(events: DataFrame) -> DataFrame:
    """Per (user_id, item_id) the valid event with the latest time, ties by the
    larger event_id: (user_id, item_id, rating, rated_at, event_id)."""
    winner = F.max(F.struct("rated_at", "event_id", "Rating"))
    return (
        valid_feed_ratings(events)
        .groupBy(F.col("UserID").alias("user_id"), F.col("ItemID").alias("item_id"))
        .agg(winner.alias("_w"))
        .select(
            "user_id",
            "item_id",
            F.col("_w.Rating").alias("rating"),
            F.col("_w.rated_at").alias("rated_at"),
            F.col("_w.event_id").alias("event_id"),
        )
    )


def upsert_ratings(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Merge the latest valid feed rating of each key into the ratings table.

    Keys with a valid event get exactly one row with the winning score; all
    other rating rows stay unchanged, repeats kept.  Merging twice gives the
    same table as merging once.
    """
    latest = latest_valid_ratings(events).select("user_id", "item_id", "rating")
    untouched = ratings.join(latest.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    return untouched.select("user_id", "item_id", "rating").unionByName(latest)


def clean_timed_ratings(events: DataFrame, scale: float = 100.0, more_than: int = 5) -> DataFrame:
    """The factorisation job's training table.

    Rating / scale (not clamped), Timestamp as UTC epoch seconds (NULL when
    invalid), rows equal in all four columns dropped, NULL ratings dropped,
    and only users with more than ``more_than`` remaining rows kept.
    """
    from cfspark.operators.prepare import filter_active_users

    cleaned = (
        events.select(
            "UserID",
            "ItemID",
            (F.col("Rating") / F.lit(float(scale))).alias("Rating"),
            F.unix_seconds(utc_instant("Timestamp")).alias("Timestamp"),
        )
        .dropDuplicates()
        .filter(F.col("Rating").isNotNull())
    )
    return filter_active_users(cleaned, more_than, user_col="UserID")
