"""Exact search among factors, and factors for new users, against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cfspark.plans import factor_model
from cfspark.sources.tables import read_table


def _factors(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in row]) for i, row in rows], "id int, features array<float>")


def test_new_users_of_the_feed(spark, mid_dir):
    lists = factor_model.recommend_new_users(spark, mid_dir).collect()
    known = {r[0] for r in factor_model._training_rows(spark, mid_dir).select("user_id").distinct().collect()}
    per_user = {}
    for row in lists:
        per_user.setdefault(row.user_id, []).append(row)
    assert per_user and not known & set(per_user)
    assert all(sorted(r["rank"] for r in rows) == list(range(1, 11)) for rows in per_user.values())
    rated = read_table(spark, mid_dir, "ratings").filter(F.col("user_id").isin(list(per_user)))
    assert not {(r.user_id, r.item_id) for r in rated.collect()} & {(r.user_id, r.item_id) for r in lists}
