"""Streaming jobs: restarts resume without loss or double counting and the
final tables equal the batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cfspark.operators.feed import latest_valid_ratings
from cfspark.plans import streams
from cfspark.sources.bucketed import BucketedTable
from cfspark.sources.tables import read_table
from cfspark.streaming import feed_stream as fs


def _feed_in_files(spark, small_dir, pieces=4):
    """Copy the feed into several parquet files in arrival order."""
    events = read_table(spark, small_dir, "rating_events")
    folder = tempfile.mkdtemp(prefix="feed-")
    arrival = events.withColumn("_t", F.unix_micros("arrived_at"))
    bounds = arrival.approxQuantile("_t", [i / pieces for i in range(1, pieces)], 0.0)
    ordered = arrival.withColumn("_piece", F.lit(0))
    for b in bounds:
        ordered = ordered.withColumn("_piece", F.col("_piece") + (F.col("_t") > b).cast("int"))
    ordered = ordered.drop("_t")
    for piece in range(pieces):
        part = ordered.filter(F.col("_piece") == piece).drop("_piece").coalesce(1)
        part.write.parquet(os.path.join(folder, f"part-{piece}"))
    files = []
    for piece in range(pieces):
        sub = os.path.join(folder, f"part-{piece}")
        name = [f for f in os.listdir(sub) if f.endswith(".parquet")][0]
        files.append(os.path.join(sub, name))
    return events, files


def _stage(files, upto, target):
    for i, path in enumerate(files[:upto]):
        link = os.path.join(target, f"events-{i}.parquet")
        if not os.path.exists(link):
            os.symlink(path, link)


def test_ingest_survives_a_restart(spark, small_dir):
    events, files = _feed_in_files(spark, small_dir)
    source = tempfile.mkdtemp(prefix="source-")
    state = tempfile.mkdtemp(prefix="state-")
    _stage(files, 2, source)
    fs.start_ingest(spark, source, state, max_files_per_trigger=1).awaitTermination()
    _stage(files, 4, source)
    fs.start_ingest(spark, source, state, max_files_per_trigger=1).awaitTermination()
    got = sorted(fs.current_ratings(spark, state).collect())
    expected = sorted(latest_valid_ratings(events).collect())
    assert got == expected and got
    bad = fs.quarantined_events(spark, state)
    assert bad.count() > 0
    assert set(r.reason for r in bad.collect()) <= {"invalid_time", "invalid_score"}


def test_running_counts_survive_a_restart(spark, small_dir):
    events, files = _feed_in_files(spark, small_dir, pieces=3)
    source = tempfile.mkdtemp(prefix="source-")
    state = tempfile.mkdtemp(prefix="state-")
    _stage(files, 1, source)
    fs.start_item_counts(spark, source, state, max_files_per_trigger=1).awaitTermination()
    _stage(files, 3, source)
    fs.start_item_counts(spark, source, state, max_files_per_trigger=1).awaitTermination()
    got = sorted(fs.item_counts(spark, state).collect())
    expected = sorted(
        events.groupBy(F.col("ItemID").alias("item_id"))
        .agg(F.count_distinct("event_id").alias("n_events"), F.count_distinct("UserID").alias("n_users"))
        .collect()
    )
    assert got == expected


def _append_events(spark, source, rows):
    """Add made-up events (event_id, Timestamp) of one user as a new file of the feed."""
    events = spark.createDataFrame([(i, 7, i, 50.0, time) for i, time in rows], _EVENT).withColumn("arrived_at", F.now())
    events.coalesce(1).write.mode("append").parquet(source)


_EVENT = "event_id long, UserID long, ItemID long, Rating double, Timestamp string"


def test_hourly_counts_drop_events_of_closed_hours(spark):
    source, state = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="state-")
    steps = [
        [(1, "2008-02-01 10:10:00"), (2, "2008-02-01 14:30:00")],
        # The watermark is at 12:30: ten o'clock is closed, one o'clock is open; event 2 comes again.
        [(3, "2008-02-01 10:20:00"), (4, "2008-02-01 13:40:00"), (2, "2008-02-01 14:30:00")],
        [(5, "2008-02-01 20:00:00")],
    ]
    for rows in steps:
        _append_events(spark, source, rows)
        fs.start_hourly_counts(spark, source, state).awaitTermination()
    rows = fs.hourly_counts(spark, state).select(F.hour("hour_start"), F.hour("hour_end"), "n_ratings").collect()
    assert sorted(map(tuple, rows)) == [(10, 11, 1), (13, 14, 1), (14, 15, 1)]


def test_bucket_sizes_and_batches_change_no_row(spark, small_dir):
    events, files = _feed_in_files(spark, small_dir, pieces=4)
    source = tempfile.mkdtemp(prefix="source-")
    _stage(files, 4, source)
    results = []
    for files_at_once, sizes in ((1, (100, 3)), (None, (1 << 20, 64))):
        state = tempfile.mkdtemp(prefix="state-")
        options = {"events_per_bucket": sizes[0], "user_buckets": sizes[1]}
        fs.start_ingest(spark, source, state, max_files_per_trigger=files_at_once, **options).awaitTermination()
        results.append([sorted(map(str, view(spark, state).collect())) for view in (fs.deliveries, fs.current_ratings)])
    assert results[0] == results[1] and len(results[0][0]) == events.select("event_id").distinct().count()
    assert len(results[0][1]) == latest_valid_ratings(events).count()


def test_a_small_batch_rewrites_few_buckets(spark):
    source, state = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="state-")
    # Made-up events of 2,000 users, then two more ratings of one of them.
    time = "2008-02-01 10:00:00"
    first = spark.range(2000).select(
        F.col("id").alias("event_id"), F.col("id").alias("UserID"), F.lit(5).cast("long").alias("ItemID"),
        F.lit(50.0).alias("Rating"), F.lit(time).alias("Timestamp"), F.timestamp_seconds(F.col("id")).alias("arrived_at"),
    )
    first.coalesce(1).write.mode("append").parquet(source)
    fs.start_ingest(spark, source, state, events_per_bucket=100).awaitTermination()
    before = {view: set(view(spark, state).inputFiles()) for view in (fs.deliveries, fs.current_ratings)}
    _append_events(spark, source, [(2000, time), (2001, "2008-02-01 11:00:00")])
    fs.start_ingest(spark, source, state, events_per_bucket=100).awaitTermination()
    for view, old in before.items():
        new = set(view(spark, state).inputFiles())
        assert len(old) >= 20 and len(new - old) == 1 and len(old - new) <= 1
    assert fs.current_ratings(spark, state).filter("user_id = 7").count() == 3


def test_a_batch_that_failed_halfway_is_finished_once(spark, small_dir, monkeypatch):
    events = read_table(spark, small_dir, "rating_events")
    state = tempfile.mkdtemp(prefix="state-")
    write = fs._update_tables(state, 1 << 20, 8)
    half = F.pmod("event_id", F.lit(2)) == 0
    write(events.filter(half), 0)

    def fail(*args):
        raise OSError("made up for the test: the cluster is lost between the two tables")

    with monkeypatch.context() as broken:
        broken.setattr(fs, "_update_current", fail)
        with pytest.raises(OSError):
            write(events.filter(~half), 1)
    for batch, number in ((events.filter(~half), 1), (events.filter(~half), 1), (events.filter(half), 0)):
        write(batch, number)
    assert sorted(fs.current_ratings(spark, state).collect()) == sorted(latest_valid_ratings(events).collect())
    assert fs.deliveries(spark, state).agg(F.sum("n_deliveries")).first()[0] == events.count()


def test_an_earlier_delivery_that_comes_last_is_the_one_that_counts(spark):
    # Made-up events: number 1 is first seen as a rating of item 70, then an older delivery names item 71 and no score.
    schema = "event_id long, UserID long, ItemID long, Rating double, Timestamp string, at int"
    time = "2008-02-01 10:00:00"
    batches = [
        [(1, 7, 70, 90.0, time, 5), (2, 7, 70, 40.0, "2007-02-01 10:00:00", 6), (3, 8, 71, 30.0, time, 6)],
        [(1, 7, 71, None, time, 2), (3, 8, 71, 60.0, time, 1)],
    ]
    source, state = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="state-")
    for batch in batches:
        events = spark.createDataFrame(batch, schema).withColumn("arrived_at", F.timestamp_seconds("at")).drop("at")
        events.coalesce(1).write.mode("append").parquet(source)
        fs.start_ingest(spark, source, state).awaitTermination()
    rows = fs.current_ratings(spark, state).select("user_id", "item_id", "rating", "event_id").collect()
    assert sorted(map(tuple, rows)) == [(7, 70, 40.0, 2), (8, 71, 60.0, 3)]
    assert [r.event_id for r in fs.quarantined_events(spark, state).collect()] == [1]


def test_a_table_is_not_written_with_other_buckets(spark):
    root = tempfile.mkdtemp(prefix="table-")
    rows = spark.range(10)
    table = BucketedTable(root, rows.schema, "id % 2")
    table.rewrite(spark, 0, table.buckets_of(rows), rows.unionByName)
    assert table.read(spark, [1]).count() == 5
    table.rewrite(spark, 1, [0], lambda old: old.filter("id > 100"))
    assert sorted(r.id for r in table.read(spark).collect()) == [1, 3, 5, 7, 9]
    with pytest.raises(ValueError, match="bucketed by"):
        BucketedTable(root, rows.schema, "id % 3").rewrite(spark, 2, [0], lambda old: old)


def test_a_conflicting_redelivery_in_a_later_batch_changes_nothing(spark):
    # Made-up events: number 1 arrives without a score, and again later with one.
    rows = [(1, 7, 70, None, "2008-02-01 10:00:00", 1), (2, 7, 71, 50.0, "2008-02-02 10:00:00", 2)]
    late = [(1, 7, 70, 70.0, "2008-02-01 10:00:00", 9)]
    schema = "event_id long, UserID long, ItemID long, Rating double, Timestamp string, at int"
    results = []
    for batches in ([rows + late], [rows, late]):
        source, state = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="state-")
        for batch in batches:
            events = spark.createDataFrame(batch, schema).withColumn("arrived_at", F.timestamp_seconds("at")).drop("at")
            events.coalesce(1).write.mode("append").parquet(source)
            fs.start_ingest(spark, source, state).awaitTermination()
        views = (fs.current_ratings, fs.quarantined_events, fs.monthly_trends, fs.deduplicated_events)
        results.append([sorted(map(str, view(spark, state).collect())) for view in views])
    assert results[0] == results[1]
    current, quarantined, _, events = results[0]
    assert len(current) == len(quarantined) == 1 and "event_id=2" in current[0] and "event_id=1" in quarantined[0]
    assert len(events) == 2 and "n_deliveries=2" in events[0]


@pytest.fixture(scope="module")
def feed_folder(spark, small_dir):
    """The tables folder of a feed that is stored as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    read_table(spark, small_dir, "rating_events").repartition(3).write.parquet(os.path.join(folder, "rating_events.parquet"))
    return folder


def test_item_counts_of_a_feed_stored_as_a_folder(spark, small_dir, feed_folder):
    expected = sorted(streams.stream_item_counts(spark, small_dir).collect())
    assert expected and sorted(streams.stream_item_counts(spark, feed_folder).collect()) == expected
    assert streams.stream_dedupe_events(spark, feed_folder).count() == streams.stream_dedupe_events(spark, small_dir).count()


def test_hourly_counts_of_a_feed_stored_as_a_folder(spark, small_dir, feed_folder):
    expected = sorted(streams.stream_watermarked_hourly_counts(spark, small_dir).collect())
    assert expected and sorted(streams.stream_watermarked_hourly_counts(spark, feed_folder).collect()) == expected
