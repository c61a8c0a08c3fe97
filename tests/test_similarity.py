"""Similarity and neighbour graphs on small hand-checked inputs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cfspark.operators.recommend import recommend_user_cf
from cfspark.operators.similarity import (
    build_neighbors,
    co_ratings,
    cosine_centered,
    cosine_corated,
    cosine_full,
    PairLayout,
    pair_components,
    pair_layout,
    top_k_neighbors,
)
from cfspark.sources.tables import read_table

# The worked example: users 0 and 1 share items 1001 and 1002, user 2 shares nothing.
SAMPLE = [
    (0, 1001, 90.0), (0, 1002, 100.0), (0, 1003, 80.0),
    (1, 1001, 90.0), (1, 1002, 100.0), (1, 1004, 70.0),
    (2, 1005, 95.0), (2, 1006, 80.0),
]

# Edge cases: perfect agreement, a negative weight, zero norms and no shared item.
EDGES = [
    (1, 10, 90.0), (1, 20, 60.0), (1, 30, 30.0),
    (2, 10, 80.0), (2, 30, 40.0), (2, 40, 60.0),
    (3, 10, 20.0), (3, 30, 100.0), (3, 40, 90.0), (3, 50, 30.0),
    (4, 20, 50.0), (4, 50, 50.0),
]


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double")


def _sims(df):
    return {(r.user1, r.user2): r.similarity for r in df.collect()}


def test_sample_components_and_three_cosines(spark):
    r = _ratings(spark, SAMPLE)
    comp = pair_components(r).collect()
    assert len(comp) == 1
    c = comp[0]
    assert (c.user1, c.user2, c.dot, c.sumsq1, c.sumsq2, c.overlap) == (0, 1, 18100.0, 18100.0, 18100.0, 2)
    assert _sims(cosine_corated(r)) == {(0, 1): 1.0}
    assert _sims(cosine_centered(r))[(0, 1)] == pytest.approx(0.970143, abs=1e-6)
    assert _sims(cosine_full(r))[(0, 1)] == pytest.approx(18100 / math.sqrt(24500 * 23000), rel=1e-12)


def test_centered_edge_cases(spark):
    sims = _sims(cosine_centered(_ratings(spark, EDGES)))
    assert sims[(1, 2)] == pytest.approx(1.0)
    assert sims[(1, 3)] == pytest.approx(-1.0)
    assert sims[(1, 4)] is None
    assert sims[(2, 3)] == pytest.approx(-0.883452, abs=1e-6)
    assert (2, 4) not in sims
    assert sims[(3, 4)] is None


def test_recommendations_on_edge_cases(spark):
    r = _ratings(spark, EDGES)
    graph = cosine_centered(r)
    recs = {(x.user_id, x.item_id): (x.predicted_score, x.rank) for x in recommend_user_cf(r, graph).collect()}
    assert recs == {(1, 50): (30.0, 1), (1, 40): (None, 2), (2, 50): (30.0, 1), (3, 20): (None, 1)}


def test_sample_recommendations_one_way_and_symmetric(spark):
    r = _ratings(spark, SAMPLE)
    graph = cosine_corated(r)
    one_way = [(x.user_id, x.item_id, x.predicted_score) for x in recommend_user_cf(r, graph).collect()]
    assert one_way == [(0, 1004, 70.0)]
    both = {(x.user_id, x.item_id, x.predicted_score) for x in recommend_user_cf(r, graph, symmetric=True).collect()}
    assert both == {(0, 1004, 70.0), (1, 1003, 80.0)}


def test_repeated_rows_multiply_pairs(spark):
    rows = [(1, 10, 50.0), (1, 10, 50.0), (2, 10, 40.0), (2, 10, None)]
    assert co_ratings(_ratings(spark, rows)).count() == 4
    for layout in (PairLayout(), PairLayout(blocks=1), PairLayout(True, 3)):
        comp = pair_components(_ratings(spark, rows), layout).first()
        assert comp.overlap == 4 and comp.dot == 2 * 50 * 40 and comp.sumsq2 == 2 * 1600


def test_cosine_laws_on_tables(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    from cfspark.operators.prepare import filter_items_by_popularity

    # The full-norm bound only holds with one row per (user, item): repeated
    # rows multiply in the dot product but not in the whole-vector norms.
    kept = filter_items_by_popularity(ratings, 25, 40).dropDuplicates(["user_id", "item_id"])
    raw = _sims(cosine_corated(kept))
    scaled = _sims(cosine_corated(kept.withColumn("rating", F.col("rating") * 3.5)))
    full = _sims(cosine_full(kept))
    assert raw, "the band keeps no pairs"
    for key, s in raw.items():
        if s is not None:
            assert -1.0 <= s <= 1.0
            assert scaled[key] == pytest.approx(s, abs=1e-12)
            if full.get(key) is not None:
                assert full[key] <= s + 1e-12


def test_top5_is_a_prefix_of_top25(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    top25 = build_neighbors(ratings, "corated", 25, 40, 25).collect()
    top5 = build_neighbors(ratings, "corated", 25, 40, 5).collect()
    by_user = {}
    for r in sorted(top25, key=lambda r: (r.user1, r["rank"])):
        by_user.setdefault(r.user1, []).append(r.user2)
    for r in top5:
        assert by_user[r.user1][r["rank"] - 1] == r.user2


def test_plans_have_no_cartesian_product_or_python(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    graph = build_neighbors(ratings, "centered", 25, 40, 25)
    plan = graph._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "WindowGroupLimit" in graph._jdf.queryExecution().optimizedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    a = sorted(build_neighbors(ratings, "centered", 25, 40, 25).select("user1", "user2").collect())
    b = sorted(build_neighbors(ratings.repartition(7), "centered", 25, 40, 25).select("user1", "user2").collect())
    assert a == b


def test_symmetric_top_k_mirrors_before_ranking(spark):
    pairs = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.9), (2, 3, 0.7)], "user1 long, user2 long, similarity double")
    got = {(r.user1, r.user2, r["rank"]) for r in top_k_neighbors(pairs, 1, symmetric=True).collect()}
    assert got == {(1, 3, 1), (2, 3, 1), (3, 1, 1)}


def test_pair_whose_shared_terms_are_all_null_has_null_similarity(spark):
    # Each shared item has a NULL score on one side, so the dot product has no term.
    rows = [(1, 10, None), (1, 20, 70.0), (1, 30, 20.0), (2, 10, 50.0), (2, 20, None), (2, 40, 10.0)]
    r = _ratings(spark, rows)
    assert _sims(cosine_centered(r)) == {(1, 2): None}
    assert _sims(cosine_corated(r)) == {(1, 2): None}


@pytest.mark.parametrize("groups", [2, 16])
def test_approximate_neighbors_are_exact_pairs_with_high_recall(spark, mid_dir, groups):
    from cfspark.functions.numeric import half_up_units
    from cfspark.operators.prepare import filter_items_by_popularity
    from cfspark.operators.similarity import approx_top_k_corated

    kept = filter_items_by_popularity(read_table(spark, mid_dir, "ratings"))
    exact = top_k_neighbors(cosine_corated(kept), 25).select("user1", "user2", "similarity")
    approx = approx_top_k_corated(kept, 25, groups).select("user1", "user2", "similarity")
    all_pairs = _sims(cosine_corated(kept))
    rows = approx.collect()
    assert len({(r.user1, r.user2) for r in rows}) == len(rows)
    per_user = {}
    for r in rows:
        assert r.user1 < r.user2
        s = all_pairs[(r.user1, r.user2)]
        assert (s is None and r.similarity is None) or r.similarity == pytest.approx(s, rel=1e-9)
        per_user[r.user1] = per_user.get(r.user1, 0) + 1
    assert max(per_user.values()) <= 25
    # An exact row may be matched by any row of the same user with the same rounded similarity.
    q = half_up_units("similarity", 6)
    ex = exact.groupBy("user1", q.alias("q")).count().withColumnRenamed("count", "ne")
    ap = approx.groupBy("user1", q.alias("q")).count().withColumnRenamed("count", "na")
    hit = ex.join(ap, ["user1", "q"], "left").select(F.sum(F.least("ne", F.coalesce("na", F.lit(0))))).first()[0]
    assert hit / exact.count() >= 0.9


def test_constant_fractional_scores_are_centred_on_zero(spark):
    # Ten times 0.1 does not sum to exactly 1, which must not show as a deviation.
    rows = [(u, i, 0.1 if u == 1 else i / 10) for u in (1, 2) for i in range(10)]
    assert _sims(cosine_centered(_ratings(spark, rows))) == {(1, 2): None}


def test_every_pair_layout_gives_the_same_sums(spark, small_dir):
    from cfspark.operators.prepare import filter_items_by_popularity

    kept = filter_items_by_popularity(read_table(spark, small_dir, "ratings"), 25, 40)
    layouts = [PairLayout(), PairLayout(True), PairLayout(False, 1), PairLayout(True, 5)]
    first, *others = (sorted(pair_components(kept, layout).collect()) for layout in layouts)
    assert first and all(other == first for other in others)
    for cosine in (cosine_full, cosine_centered):
        assert _sims(cosine(kept, layout=layouts[-1])) == _sims(cosine(kept))


def test_pair_layout_follows_ids_and_pairs(spark):
    big = _ratings(spark, [(1 << 40, 1, 5.0), (2, 1, 5.0)])
    assert pair_layout(big) == PairLayout(False, 0)
    assert _sims(cosine_corated(big)) == {(2, 1 << 40): 1.0}
    assert pair_layout(big.limit(0)) == PairLayout()
    # 40 items of 1,000 users give 20 million pairs, so 20 tasks, from 40,000 rows.
    users, items = spark.range(1000), spark.range(40)
    many = users.withColumnRenamed("id", "user_id").join(items.withColumnRenamed("id", "item_id"), F.lit(True))
    assert pair_layout(many) == PairLayout(True, 7)


def test_blocks_stay_few_as_pairs_grow(spark):
    # 2,000 items of 1,000 users give a billion pairs from 2 million rows.
    users, items = spark.range(1000), spark.range(2000)
    many = users.withColumnRenamed("id", "user_id").join(items.withColumnRenamed("id", "item_id"), F.lit(True))
    assert pair_layout(many) == PairLayout(True, 36)


@pytest.mark.parametrize("symmetric", [False, True])
def test_best_pairs_chosen_in_blocks_are_those_of_all_pairs(spark, small_dir, symmetric, monkeypatch):
    from cfspark.operators import similarity

    ratings = read_table(spark, small_dir, "ratings")
    graphs = []
    for blocks in (0, 3):
        monkeypatch.setattr(similarity, "pair_layout", lambda kept: PairLayout(blocks=blocks))
        graphs.append(sorted(build_neighbors(ratings, "corated", 20, 60, 5, symmetric).collect()))
    assert graphs[0] and graphs[0] == graphs[1]


def test_neighbors_of_chosen_users_only(spark, small_dir, monkeypatch):
    from cfspark.operators import similarity

    ratings = read_table(spark, small_dir, "ratings")
    users = ratings.filter("user_id % 3 = 0").select("user_id").distinct()
    for blocks in (0, 3):
        monkeypatch.setattr(similarity, "pair_layout", lambda kept: PairLayout(blocks=blocks))
        everyone = build_neighbors(ratings, "corated", 20, 60, 5).filter("user1 % 3 = 0").select("user1", "user2", "similarity")
        chosen = build_neighbors(ratings, "corated", 20, 60, 5, users=users).select("user1", "user2", "similarity")
        assert sorted(chosen.collect()) == sorted(everyone.collect()) != []
