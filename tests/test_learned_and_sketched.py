"""Queries whose values are learned or estimated: what is fixed is compared
exactly, the rest against its stated bound."""

import bisect
import math

import pytest

from cfspark.plans import factor_model
from cfspark.sources.tables import read_table

from conftest import assert_same_rows, duck


@pytest.mark.parametrize("query,copies", [("als_train_evaluate", 1), ("replicated_als_scale_test", 2)])
def test_training_report(spark, small_dir, query, copies):
    got = getattr(factor_model, query)(spark, small_dir).first()
    n_rows, baseline = duck(factor_model.CLEANED_FEED_SUMMARY_SQL, small_dir)[1][0]
    assert got.n_rows == copies * n_rows > 0
    assert got.baseline_rmse == pytest.approx(baseline, rel=1e-9)
    assert 0 <= got.rmse < got.baseline_rmse


@pytest.fixture(scope="module")
def heldout(small_dir):
    """The held-out rows that the model can predict: (user_id, item_id, rating, baseline error)."""
    return duck(factor_model.PREDICTABLE_HELDOUT_SQL, small_dir)[1]


@pytest.fixture(scope="module")
def factors(spark, small_dir):
    table = factor_model.als_factors(spark, small_dir)
    assert table.columns == ["side", "id", *(f"f{i}" for i in range(1, 11))]
    sides = {"user": {}, "item": {}}
    for side, number, *vector in table.collect():
        sides[side][number] = vector
    return sides


def _score(factors, user, item):
    return sum(a * b for a, b in zip(factors["user"][user], factors["item"][item]))


def test_heldout_predictions_are_products_of_factors(spark, small_dir, heldout, factors):
    rows = factor_model.als_predict_heldout(spark, small_dir).collect()
    assert rows
    assert_same_rows([r[:3] for r in rows], [r[:3] for r in heldout])
    for r in rows:
        assert r.prediction == pytest.approx(_score(factors, r.user_id, r.item_id), abs=1e-3)
    report = factor_model.als_heldout_rmse(spark, small_dir).first()
    assert report.n_rows == len(heldout)
    assert report.baseline_rmse == pytest.approx(math.sqrt(sum(r[3] ** 2 for r in heldout) / len(heldout)), rel=1e-9)
    error = math.sqrt(sum((r.prediction - r.rating) ** 2 for r in rows) / len(rows))
    assert report.rmse == pytest.approx(error, abs=1e-3)


def test_factor_recommendations_are_the_best_unseen_items(spark, small_dir, factors):
    ratings = read_table(spark, small_dir, "ratings").select("user_id", "item_id").distinct().collect()
    seen = {}
    for r in ratings:
        seen.setdefault(r.user_id, set()).add(r.item_id)
    lists = {}
    for r in factor_model.als_recommend_top10(spark, small_dir).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r)
    assert lists.keys() == factors["user"].keys()
    for user, rows in lists.items():
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert not seen[user] & {r.item_id for r in rows}
    for user in sorted(lists)[:20]:
        best = sorted((_score(factors, user, i) for i in factors["item"].keys() - seen[user]), reverse=True)[:10]
        assert [r.prediction for r in lists[user]] == pytest.approx(best, abs=1e-3)


def test_tuning_marks_the_pair_with_the_smallest_error(spark, small_dir, heldout):
    rows = factor_model.als_tune_rank_reg(spark, small_dir, {"rank": (2, 10), "reg": (0.1, 1.0)}).collect()
    assert sorted((r["rank"], r.reg) for r in rows) == [(2, 0.1), (2, 1.0), (10, 0.1), (10, 1.0)]
    assert all(r.n_rows == len(heldout) for r in rows)
    assert [r.chosen for r in rows] == [r.rmse == min(s.rmse for s in rows) for r in rows]
