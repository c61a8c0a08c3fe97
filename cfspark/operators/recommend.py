"""Neighbour-based scoring: expand edges into the neighbours' ratings, take the
similarity-weighted mean per (user, item), drop items the user has rated and
keep the best n per user.

Weights are similarities rounded half up to 6 decimals and carried as whole
numbers of millionths, so that +1 and -1 cancel to exactly zero in the
denominator and the scores do not depend on summation order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cfspark.functions.numeric import half_up_units
from cfspark.operators.rating_lists import score_lists
from cfspark.operators.similarity import RANK_DECIMALS


def distinct_edges(neighbors: DataFrame) -> DataFrame:
    """The graph with identical rows counted once."""
    return neighbors.select("user1", "user2", "similarity").dropDuplicates()


def rank_saved_neighbors(neighbors: DataFrame) -> DataFrame:
    """Restore the per-user rank a saved graph does not carry: distinct rows,
    ordered by similarity rounded to 6 decimals descending, NULLs last, then
    the smaller user2."""
    order = Window.partitionBy("user1").orderBy(
        F.desc_nulls_last(half_up_units("similarity", RANK_DECIMALS)), F.asc("user2")
    )
    return distinct_edges(neighbors).withColumn("rank", F.row_number().over(order))


def mirror_edges(edges: DataFrame) -> DataFrame:
    """Use every edge (a, b, s) in both directions."""
    back = edges.select(F.col("user2").alias("user1"), F.col("user1").alias("user2"), "similarity")
    return edges.select("user1", "user2", "similarity").unionByName(back)


def neighbor_ratings(edges: DataFrame, ratings: DataFrame, extra=()) -> DataFrame:
    """One row per edge and rating row of the neighbour:
    (user_id, neighbor, item_id, rating, similarity).

    Both sides are shuffled on the neighbour id: the edge list grows with the
    user count and is never assumed small, and a neighbour shared by many
    users is split across tasks by adaptive skew handling.
    """
    e = edges.select(F.col("user1").alias("user_id"), F.col("user2").alias("neighbor"), "similarity", *extra)
    r = ratings.select(F.col("user_id").alias("neighbor"), "item_id", "rating")
    return e.hint("merge").join(r, "neighbor").select("user_id", "neighbor", "item_id", "rating", "similarity", *extra)


def top_n_items(scores: DataFrame, n: int = 10) -> DataFrame:
    """Keep the n best items per user with ``rank`` 1..n: score rounded to 6
    decimals descending, NULLs last, then the smaller item id."""
    order = Window.partitionBy("user_id").orderBy(
        F.desc_nulls_last(half_up_units("predicted_score", RANK_DECIMALS)), F.asc("item_id")
    )
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def _score(ratings: DataFrame, neighbors: DataFrame, n, symmetric: bool, denominator: str) -> DataFrame:
    if denominator not in ("signed", "abs"):
        raise ValueError(f"unknown denominator {denominator!r}")
    edges = distinct_edges(neighbors)
    if symmetric:
        edges = mirror_edges(edges)
    edges = edges.select("user1", "user2", half_up_units("similarity", RANK_DECIMALS).alias("weight"))
    return score_lists(edges, ratings, n, denominator == "abs")


def candidate_scores(
    ratings: DataFrame, neighbors: DataFrame, symmetric: bool = False, denominator: str = "signed"
) -> DataFrame:
    """Every unseen item reachable through a user's neighbours, scored, with
    no top-n cut: (user_id, item_id, predicted_score, n_candidates).

    The score is ``sum(r * s) / sum(s)`` over the neighbours' rating rows of the
    item, skipping NULL terms; NULL when the denominator is exactly zero or a sum
    has no term.  ``denominator="abs"`` divides by ``sum(|s|)``, so negative
    neighbours cannot push scores out of range.  ``n_candidates`` counts all rows.
    """
    return _score(ratings, neighbors, None, symmetric, denominator)


def recommend_user_cf(
    ratings: DataFrame,
    neighbors: DataFrame,
    n: int = 10,
    symmetric: bool = False,
    denominator: str = "signed",
) -> DataFrame:
    """Up to n unseen items per user from the neighbours' ratings:
    (user_id, item_id, predicted_score, rank), by the score of
    :func:`candidate_scores` rounded to 6 decimals descending, NULLs last, then
    the smaller item id.

    Scoring and exclusion use all rating rows, not only banded ones, so items
    outside the popularity band can be recommended.
    """
    # Each task passes on only its users' n best, so little is left to rank.
    best = _score(ratings, neighbors, n, symmetric, denominator).drop("rank")
    return top_n_items(best, n).select("user_id", "item_id", "predicted_score", "rank")
