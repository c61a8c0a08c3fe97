"""Jobs that go on from what an earlier run stored."""

import os

from pyspark.sql import functions as F

from cfspark.operators.feed import first_deliveries, upsert_ratings
from cfspark.operators.similarity import build_neighbors
from cfspark.plans import factor_model, neighbor_refresh
from cfspark.sources.files import read_neighbors_csv, read_ratings_csv, write_ratings_csv
from cfspark.sources.tables import read_table


def test_a_refreshed_graph_equals_a_new_one(spark, small_dir, tmp_path):
    def path(name):
        return os.path.join(tmp_path, name)

    ratings, events = read_table(spark, small_dir, "ratings"), read_table(spark, small_dir, "rating_events")
    write_ratings_csv(ratings, path("ratings"))
    # Two feeds one after the other, then the second again.
    source = path("ratings")
    for number, half in enumerate((0, 1, 1)):
        feed = path(f"feed{number}")
        events.filter(F.pmod("event_id", F.lit(2)) == half).write.parquet(feed)
        merged, changes = path(f"merged{number}"), path(f"changes{number}")
        neighbor_refresh.run_refresh_neighbors_job(
            spark, source, feed, path("graph"), merged, path("neighbors"), changes, lo=20, hi=60, k=5
        )
        source = merged
        rebuilt = build_neighbors(read_ratings_csv(spark, merged), "corated", 20, 60, 5)
        expected = sorted(map(tuple, rebuilt.select("user1", "user2", "similarity").collect()), key=str)
        assert sorted(map(tuple, read_neighbors_csv(spark, path("neighbors")).collect()), key=str) == expected and expected
        kinds = {row.change for row in spark.read.csv(changes, header=True).collect()}
        assert kinds == {"kept"} if number == 2 else "added" in kinds


def test_only_users_with_a_changed_pair_are_searched_again(spark):
    # Made-up ratings: users 1 to 3 share item 10, users 4 to 6 share item 20.  User 2 changes a score.
    def table(score):
        rows = [(1, 10, 5.0), (2, 10, score), (3, 10, 7.0), (4, 20, 5.0), (5, 20, 6.0), (6, 20, None)]
        return spark.createDataFrame(rows, "user_id long, item_id long, rating double")

    def changed(old, new):
        return {row.user_id for row in neighbor_refresh.users_with_changed_pairs(old, new).collect()}

    assert changed(table(6.0), table(8.0)) == {1, 2}
    assert changed(table(6.0), table(6.0)) == set()
    assert changed(table(6.0), table(6.0).filter("item_id = 10")) == {4, 5, 6}


def test_a_stored_graph_holds_no_pair_sums(spark, small_dir, tmp_path):
    stored = neighbor_refresh.StoredGraph(str(tmp_path), 20, 60, 5)
    stored.build(read_table(spark, small_dir, "ratings"))
    assert os.listdir(tmp_path) == ["graph"]


def test_stored_factors_serve_new_users(spark, small_dir, tmp_path):
    old, new, factors, lists = (os.path.join(tmp_path, name) for name in ("old", "new", "factors", "lists"))
    ratings = read_table(spark, small_dir, "ratings")
    write_ratings_csv(ratings.filter("user_id % 5 > 0"), old)
    write_ratings_csv(upsert_ratings(ratings, first_deliveries(read_table(spark, small_dir, "rating_events"))), new)
    factor_model.run_train_factors_job(spark, old, factors)
    factor_model.run_recommend_new_users_job(spark, new, factors, lists, n=3)
    rows = spark.read.csv(lists, header=True, inferSchema=True)
    assert rows.filter("user_id % 5 = 0").count() > 0
    assert rows.groupBy("user_id").count().filter("count <> 3").count() == 0
