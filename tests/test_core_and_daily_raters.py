"""The stable core of the ratings and the daily summaries of the feed."""

import collections
import random
import tempfile
from cfspark.operators.prepare import stable_core


def peeled(rows, more_than, lo, hi):
    popular = collections.Counter(item for _, item, _ in rows)
    rows = [row for row in rows if popular[row[1]] <= hi]
    while True:
        users, items = (collections.Counter(row[k] for row in rows) for k in (0, 1))
        kept = [row for row in rows if users[row[0]] > more_than and items[row[1]] >= lo]
        if len(kept) == len(rows):
            return sorted(kept, key=str)
        rows = kept


def test_stable_core_equals_peeling_and_stays(spark):
    draw = random.Random(7)
    # Made-up ratings with a hot item, repeats and missing scores; a chain of items holds only at its start.
    rows = [(min(int(draw.expovariate(0.03)), 200), int(draw.expovariate(0.05)), draw.choice([None, 50.0])) for _ in range(2500)]
    rows += [(1000 + u, 500 + (u + k) // 4, 1.0) for u in range(40) for k in range(4)] + [(u, 999, 5.0) for u in range(300)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    core = stable_core(ratings, 5, 12, 250)
    expected = peeled(rows, 5, 12, 250)
    assert sorted(map(tuple, core.collect()), key=str) == expected and 0 < len(expected) < len(rows)
    assert sorted(map(tuple, stable_core(core, 5, 12, 250).collect()), key=str) == expected
    assert stable_core(ratings, 5, 2500, 3000).count() == 0
