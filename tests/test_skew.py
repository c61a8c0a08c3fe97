"""A user holding a third of all rows: results must not change when adaptive
execution splits the skewed partitions of the sort-merge joins."""

import pytest
from pyspark.sql import functions as F

from cfspark.operators.recommend import recommend_user_cf
from cfspark.operators.similarity import build_neighbors


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up ratings: user 1 rates items 0-349 several times; 300 other users
    # rate 20 hashed items each, some beyond user 1's range.
    hot = spark.range(0, 3000).select(
        F.lit(1).cast("long").alias("user_id"),
        (F.col("id") % 350).alias("item_id"),
        ((F.col("id") * 7) % 101).cast("double").alias("rating"),
    )
    others = spark.range(0, 6000).select(
        (F.col("id") % 300 + 2).alias("user_id"),
        F.pmod(F.xxhash64("id"), F.lit(400)).alias("item_id"),
        F.pmod(F.xxhash64(F.col("id") + 7), F.lit(101)).cast("double").alias("rating"),
    )
    return hot.unionByName(others)


def _run(spark, ratings, split):
    keys = {
        "spark.sql.adaptive.skewJoin.enabled": "true" if split else "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        graph = build_neighbors(ratings, "corated", 1, 100000, 25)
        recs = recommend_user_cf(ratings, graph.select("user1", "user2", "similarity"))
        return sorted(
            (r.user_id, r.item_id, None if r.predicted_score is None else round(r.predicted_score, 9), r["rank"])
            for r in recs.collect()
        )
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_skew_splitting_keeps_results(spark, skewed):
    plain = _run(spark, skewed, split=False)
    split = _run(spark, skewed, split=True)
    assert plain and plain == split
    assert 1 in {r[0] for r in plain}
