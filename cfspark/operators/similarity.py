"""User-user similarity over co-rated items and per-user top-k neighbours.

Three cosine variants share one pair aggregation:

* co-rated (raw): numerator and both norms over the co-rated row pairs;
* centered: the same on scores minus the user's mean over all kept ratings
  (not Pearson correlation, whose means cover only the shared items);
* full-norm: numerator over co-rated pairs, norms over each user's whole
  kept vector.

Pairs are enumerated by a self equi-join on the item with ``user1 < user2``,
so users without a shared item never form a pair.  The popularity band
(:func:`cfspark.operators.prepare.filter_items_by_popularity`) bounds the rows
per item and thus the pairs any one item can produce.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cfspark.functions.numeric import half_up_units
from cfspark.operators.pair_blocks import pair_sums_in_blocks
from cfspark.operators.prepare import filter_items_by_popularity

RANK_DECIMALS = 6


def co_ratings(ratings: DataFrame, value: str = "rating", extra=()) -> DataFrame:
    """One row per pair of rating rows of the same item from users u < v:
    (item_id, user1, user2, value1, value2).  Repeated rows multiply.
    Each column in ``extra`` is carried along as ``<name>1`` and ``<name>2``.

    Expects banded input: the rows of one item meet in one task, so an
    unbanded hot item would produce all of its pairs in that task.
    """
    # Both sides are the same DataFrame, so Spark computes and shuffles the
    # input once and reuses that exchange for the other side.  Every item
    # matches up to the band's row cap on both sides; a sort-merge join walks
    # those runs directly, where a broadcast hash join would chain through the
    # duplicates of each key and is several times slower.
    base = ratings.select("item_id", "user_id", F.col(value).alias("_v"), *extra)
    a, b = base.alias("a"), base.alias("b")
    cond = (F.col("a.item_id") == F.col("b.item_id")) & (F.col("a.user_id") < F.col("b.user_id"))
    return a.hint("merge").join(b, cond).select(
        F.col("a.item_id").alias("item_id"),
        F.col("a.user_id").alias("user1"),
        F.col("b.user_id").alias("user2"),
        F.col("a._v").alias("value1"),
        F.col("b._v").alias("value2"),
        *[F.col(f"a.{c}").alias(f"{c}1") for c in extra],
        *[F.col(f"b.{c}").alias(f"{c}2") for c in extra],
    )


_ID_BITS = 31

#: Co-rating rows summed where two blocks meet, the usual limit of blocks, and the ratings of a block beyond which there are more.
TASK_PAIRS, MAX_BLOCKS, BLOCK_RATINGS = 1 << 20, 36, 1 << 22


@dataclass(frozen=True)
class PairLayout:
    """How user pairs are summed; every layout gives the same rows.

    With ``packed_key`` a pair is grouped as one long, for ids in [0, 2**31).
    With ``blocks`` users are hashed into so many blocks and pairs are summed
    where two blocks meet; with 0 every co-rating row is shuffled to its pair.
    """

    packed_key: bool = False
    blocks: int = 0


def pair_layout(kept: DataFrame) -> PairLayout:
    """Choose the layout for banded ratings from their ids and the pairs that their items will give.

    Blocks copy each rating once per block instead of shuffling each pair row.
    More pairs need more blocks, up to where the copies are half as many as the
    pair rows that they save.  Beyond :data:`MAX_BLOCKS` only the memory of a
    task asks for more, so that the copies grow with the ratings.
    """
    items = kept.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    pairs = F.col("n") * (F.col("n") - 1) / 2
    low, high, n_rows, n_pairs = items.agg(F.min("low"), F.max("high"), F.sum("n"), F.sum(pairs)).first()
    if not n_rows:
        return PairLayout()
    blocks = min(math.ceil(math.sqrt(2 * n_pairs / TASK_PAIRS)), int(n_pairs / (2 * n_rows)))
    blocks = min(blocks, max(MAX_BLOCKS, math.ceil(n_rows / BLOCK_RATINGS)))
    return PairLayout(low >= 0 and high < (1 << _ID_BITS), blocks)


def _sum_pairs(co: DataFrame, sums, packed_key: bool) -> DataFrame:
    """Aggregate co-rating rows per (user1, user2).

    A pair's rows come from different items, so a map-side partial aggregate
    almost never finds two of them in the same task; they are shuffled on
    the pair instead and summed once.  Hashing on both users spreads a very
    active user's pairs over all tasks.  A packed key is grouped as one long,
    which hashes faster than two columns.
    """
    key = F.shiftleft(F.col("user1"), _ID_BITS) + F.col("user2")
    pair = ["_pair"] if packed_key else ["user1", "user2"]
    rows = co.withColumn("_pair", key) if packed_key else co
    grouped = rows.repartition(*pair).groupBy(*pair).agg(*sums)
    users = [F.col("user1"), F.col("user2")]
    if packed_key:
        users = [F.shiftright("_pair", _ID_BITS).alias("user1"), F.col("_pair").bitwiseAND(F.lit((1 << _ID_BITS) - 1)).alias("user2")]
    return grouped.select(*users, *[c for c in grouped.columns if c not in pair])


def _component_sums() -> list:
    v1, v2 = F.col("value1"), F.col("value2")
    return [
        F.sum(v1 * v2).alias("dot"),
        F.sum(v1 * v1).alias("sumsq1"),
        F.sum(v2 * v2).alias("sumsq2"),
        F.count(F.lit(1)).alias("overlap"),
    ]


def pair_components(ratings: DataFrame, layout: PairLayout = PairLayout(), value: str = "rating") -> DataFrame:
    """Per (user1, user2) of banded ratings: dot product, both sums of squares (NULL
    terms skipped) and ``overlap``, the number of co-rating row pairs."""
    if layout.blocks:
        return pair_sums_in_blocks(ratings.select("item_id", "user_id", F.col(value).alias("value")), layout.blocks)
    return _sum_pairs(co_ratings(ratings, value), _component_sums(), layout.packed_key)


def corated_similarity(components: DataFrame) -> DataFrame:
    """Cosine of each row of :func:`pair_components`, NULL when a norm is zero, with its ``overlap``."""
    # One square root of the product rounds once, so with whole-number sums
    # proportional vectors (and any single shared item) score exactly 1.
    # Cauchy-Schwarz bounds the value by 1; clamping only removes rounding noise.
    denom = F.sqrt(F.col("sumsq1") * F.col("sumsq2"))
    q = F.col("dot") / denom
    sim = F.when(denom != 0, F.when(q > 1.0, F.lit(1.0)).when(q < -1.0, F.lit(-1.0)).otherwise(q))
    return components.select("user1", "user2", sim.alias("similarity"), "overlap")


def cosine_corated(kept: DataFrame, min_overlap: int = 1, layout: PairLayout = PairLayout()) -> DataFrame:
    """Raw cosine on co-rated items of the given (already banded) ratings.

    NULL when a norm is zero.  Adds ``overlap``; pairs with fewer co-rating
    row pairs than ``min_overlap`` are dropped.
    """
    out = corated_similarity(pair_components(kept, layout))
    return out if min_overlap <= 1 else out.filter(F.col("overlap") >= min_overlap)


def centered_scores(kept: DataFrame) -> DataFrame:
    """Scores centred on the user's mean and scaled by the user's count:
    ``rating * n - total``.  The positive factor ``n`` cancels in every
    cosine, and with whole-number scores all later sums stay exact.  Users who
    give one score to everything are centred on exactly 0."""
    r = F.col("rating")
    stats = kept.groupBy("user_id").agg(
        F.count(r).alias("_n"), F.sum(r).alias("_total"), (F.min(r) < F.max(r)).alias("_varies")
    )
    centered = F.when(F.col("_varies"), r * F.col("_n") - F.col("_total")).otherwise(r * 0)
    return kept.join(stats, "user_id").select("user_id", "item_id", centered.alias("centered"))


def cosine_centered(kept: DataFrame, min_overlap: int = 1, layout: PairLayout = PairLayout()) -> DataFrame:
    """Mean-centred cosine on co-rated items; in [-1, 1] or NULL (constant raters)."""
    out = corated_similarity(pair_components(centered_scores(kept), layout, "centered"))
    return out if min_overlap <= 1 else out.filter(F.col("overlap") >= min_overlap)


def user_norms(ratings: DataFrame) -> DataFrame:
    """L2 norm of each user's whole rating vector (NULL scores skipped)."""
    r = F.col("rating")
    return ratings.groupBy("user_id").agg(F.sqrt(F.sum(r * r)).alias("norm"))


def _with_squares(kept: DataFrame) -> DataFrame:
    """The rows that have a score, with ``sq``, the sum of squares of all of their user's scores."""
    r = F.col("rating")
    scored = kept.filter(r.isNotNull())
    return scored.join(scored.groupBy("user_id").agg(F.sum(r * r).alias("sq")), "user_id")


def _full_similarity(sums: DataFrame) -> DataFrame:
    denom = F.sqrt(F.col("sumsq1") * F.col("sumsq2"))
    return sums.select("user1", "user2", F.when(denom != 0, F.col("dot") / denom).alias("similarity"))


def cosine_full(kept: DataFrame, layout: PairLayout = PairLayout()) -> DataFrame:
    """Cosine of whole user vectors for every pair sharing an item.

    The dot product runs over co-rated row pairs, each norm over all of the
    user's kept scores.  Rows with a NULL score are ignored.  The per-user
    sums of squares are attached to the rating rows before pairing, so the
    large pair table is never shuffled for a join.
    """
    rows = _with_squares(kept)
    if layout.blocks:
        return _full_similarity(pair_sums_in_blocks(rows.withColumnRenamed("rating", "value"), layout.blocks))
    dot = F.sum(F.col("value1") * F.col("value2")).alias("dot")
    squares = [F.first(f"sq{i}").alias(f"sumsq{i}") for i in (1, 2)]
    return _full_similarity(_sum_pairs(co_ratings(rows, extra=("sq",)), [dot, *squares], layout.packed_key))


def top_k_neighbors(pairs: DataFrame, k: int = 25, symmetric: bool = False, keep=("similarity",)) -> DataFrame:
    """Keep the k most similar rows per ``user1`` and number them in ``rank``.

    Order: similarity rounded half up to 6 decimals descending, NULLs last,
    then the smaller ``user2``.  With ``symmetric`` every pair (u, v, s) is
    also offered as (v, u, s) before ranking.  The filter sits directly on the
    row number, so Spark keeps at most k rows per user before the shuffle.
    """
    cols = ["user1", "user2", *keep]
    pairs = pairs.select(*cols)
    if symmetric:
        mirrored = pairs.select(
            F.col("user2").alias("user1"), F.col("user1").alias("user2"), *[F.col(c) for c in keep]
        )
        pairs = pairs.unionByName(mirrored)
    order = Window.partitionBy("user1").orderBy(
        F.desc_nulls_last(half_up_units("similarity", RANK_DECIMALS)), F.asc("user2")
    )
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def related_items(kept: DataFrame, k: int = 25) -> DataFrame:
    """Each item's k most similar items of the given (already banded) ratings, by
    cosine over their users: (item_id, related_item_id, similarity, rank).

    A user's several scores of an item count as their mean.  This is the
    whole-vector cosine with users and items in each other's place.  A user may
    have rated many of the items, so these pairs are always summed in blocks.
    """
    scored = kept.filter(F.col("rating").isNotNull()).groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating"))
    swapped = scored.select(F.col("item_id").alias("user_id"), F.col("user_id").alias("item_id"), "rating").persist()
    rows = _with_squares(swapped).withColumnRenamed("rating", "value")
    best = pair_sums_in_blocks(rows, max(pair_layout(swapped).blocks, 4), k, both_ways=True)
    return top_k_neighbors(_full_similarity(best), k).select(
        F.col("user1").alias("item_id"), F.col("user2").alias("related_item_id"), "similarity", "rank"
    )


def build_neighbors(
    ratings: DataFrame,
    metric: str = "centered",
    lo: int = 50,
    hi: int = 1000,
    k: int = 25,
    symmetric: bool = False,
    min_overlap: int = 1,
    users: DataFrame = None,
) -> DataFrame:
    """Neighbour graph from raw ratings: popularity band, then the chosen
    cosine, then the per-user top k.  Returns user1, user2, similarity, overlap, rank.

    With ``users``, distinct rows of one column ``user_id``, only their neighbours are looked for.
    """
    if metric not in ("centered", "corated"):
        raise ValueError(f"unknown metric {metric!r}")
    kept = filter_items_by_popularity(ratings, lo, hi)
    layout = pair_layout(kept)
    if layout.blocks:
        scores = centered_scores(kept).withColumnRenamed("centered", "value") if metric == "centered" else kept.withColumnRenamed("rating", "value")
        if users is not None:
            chosen = scores.join(users.withColumn("chosen", F.lit(True)), "user_id", "left")
            scores = chosen.withColumn("chosen", F.coalesce("chosen", F.lit(False)))
        best = pair_sums_in_blocks(scores, layout.blocks, k, symmetric, min_overlap)
        return top_k_neighbors(corated_similarity(best), k, keep=("similarity", "overlap"))
    cosine = cosine_centered if metric == "centered" else cosine_corated
    best = top_k_neighbors(cosine(kept, min_overlap, layout), k, symmetric, keep=("similarity", "overlap"))
    return best if users is None else best.join(users.withColumnRenamed("user_id", "user1"), "user1", "left_semi")


def approx_top_k_corated(kept: DataFrame, k: int = 25, groups: int = 16, packed_key: bool = False) -> DataFrame:
    """About k most similar users per user1 by raw co-rated cosine, scoring
    only a share of the pairs for most users.

    Users are hashed into ``groups``, and first only pairs within a group are
    scored.  A user who finds k partners at a rounded 1.0 there, the highest
    possible value, is finished: the exact list holds the same values, perhaps
    of other partners with smaller ids.  The remaining users, who have few
    partners or few perfect ones, are scored against everybody.  Each pair's
    similarity is exact, as all of its co-rating rows are summed.
    """
    kept = kept.select("item_id", "user_id", "rating", F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("_group"))
    left = kept.select("item_id", "_group", F.col("user_id").alias("user1"), F.col("rating").alias("value1"))
    right = kept.select("item_id", "_group", F.col("user_id").alias("user2"), F.col("rating").alias("value2"))

    def best(rows: DataFrame, on: list) -> DataFrame:
        pairs = rows.hint("merge").join(right, on).filter(F.col("user1") < F.col("user2"))
        return top_k_neighbors(corated_similarity(_sum_pairs(pairs, _component_sums(), packed_key)), k)

    perfect = half_up_units("similarity", RANK_DECIMALS) == 10**RANK_DECIMALS
    n_perfect = F.count_if(perfect).over(Window.partitionBy("user1"))
    finished = best(left, ["item_id", "_group"]).withColumn("_perfect", n_perfect).filter(F.col("_perfect") >= k)
    finished = finished.drop("_perfect").persist()
    remaining = left.join(finished.select("user1").distinct(), "user1", "left_anti")
    return finished.unionByName(best(remaining, ["item_id"]))
