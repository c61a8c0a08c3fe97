"""Hard negatives against scores computed one by one."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cfspark.llm import hard_negatives


def plain_hard_negatives(rows):
    usable = {
        i: (label, [math.floor(256 * x) for x in vector])
        for i, vector, label in rows
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = []
    for anchor in (i for i in usable if i % 10 == 0):
        label, vector = usable[anchor]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            hard = [s for s in scores if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            found += [(anchor, i, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(hard[:10], 1)]
    return sorted(found)


def test_odd_rows(spark):
    # Made-up vectors: ties, copies, missing and infinite parts, other lengths, one label for a third of the rows.
    draw = random.Random(5)
    rows = [(i, [draw.choice([-1.5, -0.25, 0.1, 0.5, 3.0]) for _ in range(11)], draw.choice([0, 0, 1, 2])) for i in range(300)]
    rows += [(300 + i, [0.5] * 11, i % 2) for i in range(60)]
    rows += [(400, None, 1), (401, [0.5] * 11, None), (402, [0.5, None], 1), (403, [math.nan], 1), (404, [math.inf], 1)]
    rows += [(410, [2.0, 1.0], 1), (420, [], 2), (430, [0.1] * 19, 0), (None, [0.5] * 11, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("row", F.lit(1))
    twice = table.unionByName(table.where("vec_id < 50")).repartition(5)
    found = hard_negatives.mine_hard_negatives(twice, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_hard_negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_looked_up_scores_are_inner_products():
    draw = np.random.default_rng(4)
    rows, anchors = draw.integers(-900, 900, (70, 24)), draw.integers(-900, 900, (9, 24))
    planes = np.stack([np.packbits(rows >> k & 1, axis=1, bitorder="little").T for k in reversed(range(11))])
    assert (hard_negatives.look_up_scores(planes, hard_negatives.subset_sums(anchors)) == rows @ anchors.T).all()
