"""Structured Streaming jobs over the at-least-once rating feed.

Every job reads the feed with a declared schema, keeps its progress in a
checkpoint folder and writes each micro-batch with ``foreachBatch``.  Restarting
a stopped job resumes from the checkpoint.

Events and current ratings are stored tables in buckets: a micro-batch rewrites
only the buckets that it touches, and one that is replayed after a failure
changes nothing.  Running counts are written to a new folder per batch, tagged
with the batch id, and readers take each key's row of the latest batch.

Stateful steps of the counts live in Spark's state store, partitioned by key
across the cluster; counts are merged map-side.  The state is kept in RocksDB, on
disk, unless the session names another provider.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from cfspark.functions.time import utc_instant
from cfspark.operators.feed import rating_trends
from cfspark.schemas import CURRENT_RATINGS, RATING_EVENTS
from cfspark.sources.bucketed import BucketedTable
from cfspark.sources.versioned import committed_versions, publish_version

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(
    spark: SparkSession, source_dir: str, file_glob: str = None, max_files_per_trigger: int = None
) -> DataFrame:
    """The feed as a stream of parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(RATING_EVENTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _batch_writer(out_dir: str, prepare=None):
    """foreachBatch sink writing each batch to a fresh folder with its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        target = os.path.join(out_dir, f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
        rows.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(target)

    return write


def _start(df: DataFrame, out_dir: str, checkpoint: str, mode: str, prepare=None, available_now=True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(_batch_writer(out_dir, prepare))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = df.sparkSession.conf
    if conf.get(_STATE_PROVIDER, None) is not None:
        return writer.start()
    # A query copies the session's settings when it starts.
    conf.set(_STATE_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_PROVIDER)


def latest_by_key(spark: SparkSession, out_dir: str, keys) -> DataFrame:
    """Resolve a folder of batch outputs to one row per key: the row of the
    highest batch id (replayed batches carry identical rows)."""
    batches = spark.read.parquet(os.path.join(out_dir, "batch=*"))
    value_cols = [c for c in batches.columns if c not in (*keys, "_batch")]
    latest = F.max_by(F.struct(*value_cols), "_batch").alias("_v")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


# --- current ratings --------------------------------------------------------

INVALID_TIME, INVALID_SCORE = "invalid_time", "invalid_score"


def _classify(events: DataFrame) -> DataFrame:
    r = F.col("Rating")
    rated_at = utc_instant("Timestamp")
    reason = F.when(rated_at.isNull(), INVALID_TIME).when(r.isNull() | (r < 0) | (r > 100), INVALID_SCORE)
    return events.withColumn("rated_at", rated_at).withColumn("reason", reason)


def _first_deliveries(rows: DataFrame, n_deliveries) -> DataFrame:
    """One row per event: its earliest delivery among ``rows``, and the number of deliveries."""
    first = F.min(F.struct("arrived_at", "UserID", "ItemID", "Rating", "Timestamp")).alias("_f")
    return rows.groupBy("event_id").agg(first, n_deliveries.alias("n_deliveries")).select("event_id", "_f.*", "n_deliveries")


#: Tables under a stream's state folder: every event once, and the current rating of each user and item.
EVENTS, CURRENT = "events", "current"
_EVENT_SCHEMA = StructType([*RATING_EVENTS.fields]).add("n_deliveries", LongType())
_DELIVERY = ("arrived_at", "UserID", "ItemID", "Rating", "Timestamp")
#: What a batch says of its events, and the delivery that they were judged by before.
_CHANGE_SCHEMA = StructType([*_EVENT_SCHEMA.fields]).add("known", StructType([RATING_EVENTS[name] for name in _DELIVERY]))


def _event_table(state_root: str, events_per_bucket: int) -> BucketedTable:
    # Events arrive about in the order of their ids, so a batch touches the newest buckets.
    return BucketedTable(os.path.join(state_root, EVENTS), _EVENT_SCHEMA, f"event_id div {events_per_bucket}")


def _current_table(state_root: str, user_buckets: int) -> BucketedTable:
    return BucketedTable(os.path.join(state_root, CURRENT), CURRENT_RATINGS, f"pmod(xxhash64(user_id), {user_buckets})")


def _winners(events: DataFrame) -> DataFrame:
    """The latest valid event of each user and item, ties by larger event_id."""
    valid = _classify(events).filter(F.col("reason").isNull())
    return _latest(
        valid.select(
            F.col("UserID").alias("user_id"), F.col("ItemID").alias("item_id"), F.col("Rating").alias("rating"), "rated_at", "event_id"
        )
    )


def _latest(ratings: DataFrame) -> DataFrame:
    latest = F.max(F.struct("rated_at", "event_id", "rating")).alias("_w")
    winners = ratings.groupBy("user_id", "item_id").agg(latest)
    return winners.select("user_id", "item_id", "_w.rating", "_w.rated_at", "_w.event_id")


def _update_tables(state_root: str, events_per_bucket: int, user_buckets: int):
    """foreachBatch sink that merges each batch into the event table and, with
    ``user_buckets``, into the current ratings.

    What the batch changes is written down first, next to what was known of its
    events.  A replay after a failure reads that record and goes on with the
    table that lacks the batch.
    """
    events = _event_table(state_root, events_per_bucket)
    changes_root = os.path.join(state_root, "changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recorded = committed_versions(spark, changes_root, after=batch_id - 1)
        if not recorded:
            new = _first_deliveries(batch, F.count(F.lit(1))).persist()
            known = events.read(spark, events.buckets_of(new)).select("event_id", F.struct(*_DELIVERY).alias("known"))
            recorded = [publish_version(new.join(known, "event_id", "left"), changes_root, batch_id)]
            new.unpersist()
        changes = spark.read.schema(_CHANGE_SCHEMA).parquet(recorded[0])
        rows = changes.select(*_EVENT_SCHEMA.names)
        events.rewrite(
            spark, batch_id, events.buckets_of(rows), lambda old: _first_deliveries(old.unionByName(rows), F.sum("n_deliveries"))
        )
        if user_buckets:
            _update_current(spark, batch_id, changes, events, _current_table(state_root, user_buckets))

    return write


def _update_current(spark: SparkSession, batch_id: int, changes: DataFrame, events: BucketedTable, current: BucketedTable) -> None:
    """Merge a batch's new events into the current ratings.

    A delivery can turn out to be earlier than the one that an event was judged
    by.  The ratings of the users and items of such events are worked out again
    from the event table.
    """
    earlier = F.struct(*_DELIVERY) < F.col("known")
    winners = _winners(changes.filter(F.col("known").isNull()))
    rejudged = changes.filter(earlier)
    keys = None
    if not rejudged.isEmpty():
        keys = rejudged.select(
            F.inline(F.array(F.struct("UserID", "ItemID"), F.struct("known.UserID", "known.ItemID"))).alias("user_id", "item_id")
        ).distinct()
        theirs = (F.col("UserID") == F.col("user_id")) & (F.col("ItemID") == F.col("item_id"))
        winners = _latest(winners.unionByName(_winners(events.read(spark).join(keys, theirs, "left_semi"))))
    winners = winners.persist()
    touched = winners.select("user_id") if keys is None else winners.select("user_id").unionByName(keys.select("user_id"))

    def merge(old: DataFrame) -> DataFrame:
        kept = old if keys is None else old.join(keys, ["user_id", "item_id"], "left_anti")
        return _latest(kept.unionByName(winners))

    current.rewrite(spark, batch_id, current.buckets_of(touched), merge)
    winners.unpersist()


def _read_table(spark: SparkSession, state_root: str, table: str, schema) -> DataFrame:
    """A table of :func:`start_ingest`, bucketed in whatever way it was written."""
    return BucketedTable(os.path.join(state_root, table), schema).read(spark)


def deliveries(spark: SparkSession, state_root: str) -> DataFrame:
    """One row per event of the feed so far: its earliest delivery and the number of deliveries."""
    return _read_table(spark, state_root, EVENTS, _EVENT_SCHEMA)


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    state_root: str,
    file_glob: str = None,
    max_files_per_trigger: int = None,
    available_now: bool = True,
    events_per_bucket: int = 1 << 20,
    user_buckets: int = 32,
) -> StreamingQuery:
    """Stream the feed into a table of events and a table of current ratings.

    Each micro-batch rewrites only the buckets that it touches, and no state
    grows in the executors' memory.  Every event is judged by its earliest
    delivery of all batches: those with an invalid time or a score outside
    [0, 100] are quarantined with their reason (:func:`quarantined_events`),
    and the latest valid event of each user and item is its rating
    (:func:`current_ratings`).  No event is dropped for arriving late, and a
    stream that is stopped and restarted anywhere ends with the same tables.

    ``events_per_bucket`` ids share a bucket of events.  The current ratings are
    spread over ``user_buckets`` by user; 0 keeps only the table of events.
    """
    events = read_feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(_update_tables(state_root, events_per_bucket, user_buckets))
    writer = writer.option("checkpointLocation", os.path.join(state_root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_ratings(spark: SparkSession, state_root: str) -> DataFrame:
    """The current-ratings table: per key the latest valid event, ties by larger event_id."""
    return _read_table(spark, state_root, CURRENT, CURRENT_RATINGS)


def quarantined_events(spark: SparkSession, state_root: str) -> DataFrame:
    """Rejected events, one row per event_id, with the reason."""
    judged = _classify(deliveries(spark, state_root)).filter(F.col("reason").isNotNull())
    return judged.drop("rated_at", "n_deliveries")


# --- running counts -------------------------------------------------------


def start_item_counts(
    spark: SparkSession, source_dir: str, state_root: str, file_glob: str = None, max_files_per_trigger: int = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running per-item counts of distinct events and distinct raters.

    Two de-duplications (by event and by item-user pair) feed one running
    aggregate in update mode; every trigger writes the items it changed.
    """
    events = read_feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
    by_event = events.dropDuplicates(["event_id"]).select("ItemID", F.lit(1).alias("e"), F.lit(0).alias("u"))
    by_user = events.dropDuplicates(["ItemID", "UserID"]).select("ItemID", F.lit(0).alias("e"), F.lit(1).alias("u"))
    counts = by_event.unionByName(by_user).groupBy(F.col("ItemID").alias("item_id")).agg(
        F.sum("e").cast("long").alias("n_events"), F.sum("u").cast("long").alias("n_users")
    )
    return _start(counts, os.path.join(state_root, "out"), os.path.join(state_root, "checkpoint"), "update",
                  available_now=available_now)


def item_counts(spark: SparkSession, state_root: str) -> DataFrame:
    return latest_by_key(spark, os.path.join(state_root, "out"), ["item_id"])


def monthly_trends(spark: SparkSession, state_root: str) -> DataFrame:
    """Monthly counts, distinct users and mean score by event time of what :func:`start_ingest` logged.

    Events of any lateness update their own month.
    """
    return rating_trends(deliveries(spark, state_root))


def deduplicated_events(spark: SparkSession, state_root: str) -> DataFrame:
    """Exactly one row per event that :func:`start_ingest` logged: its first delivery and the delivery count."""
    return deliveries(spark, state_root).select(
        "event_id",
        "UserID",
        "ItemID",
        "Rating",
        "Timestamp",
        F.col("arrived_at").alias("first_arrived_at"),
        "n_deliveries",
    )


def start_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    state_root: str,
    file_glob: str = None,
    lateness: str = "2 hours",
    max_files_per_trigger: int = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ratings per hour of event time.  An hour is closed and written once the
    watermark (latest event time minus ``lateness``) passes its end; events
    arriving for a closed hour are dropped.  Redeliveries count once."""
    events = read_feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
    timed = events.withColumn("rated_at", utc_instant("Timestamp")).filter(F.col("rated_at").isNotNull())
    deduped = timed.withWatermark("rated_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    hourly = deduped.groupBy(F.window("rated_at", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.approx_count_distinct("UserID").alias("n_users_estimate")
    ).select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "n_ratings", "n_users_estimate")
    return _start(hourly, os.path.join(state_root, "out"), os.path.join(state_root, "checkpoint"), "append",
                  available_now=available_now)


def hourly_counts(spark: SparkSession, state_root: str) -> DataFrame:
    return latest_by_key(spark, os.path.join(state_root, "out"), ["hour_start"])
