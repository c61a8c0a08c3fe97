"""Plan shape: scans read only the columns a query uses, and per-user top-k
is limited before its shuffle."""

import re

import pytest

from cfspark.operators import profiles as profile_operators
from cfspark.plans import feed, profiles


def _read_schemas(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.mark.parametrize(
    "query,columns",
    [
        (profiles.item_popularity, {"item_id"}),
        (profiles.user_means, {"user_id", "rating"}),
        (feed.drop_duplicate_events, {"UserID", "ItemID", "Rating", "Timestamp"}),
    ],
)
def test_scans_are_pruned(spark, small_dir, query, columns):
    schemas = _read_schemas(query(spark, small_dir))
    assert schemas
    for schema in schemas:
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read == columns


def test_quality_report_deals_rows_out_by_key_before_it_sums(spark, small_dir, monkeypatch):
    report = profiles.ratings_quality_report(spark, small_dir).collect()
    monkeypatch.setattr(profile_operators, "REPORT_ROWS", 500)
    df = profiles.ratings_quality_report(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id#\d+L, item_id#\d+L, \d+\), REPARTITION_BY_NUM", plan)
    assert not re.search(r"hashpartitioning\(user_id#\d+L, item_id#\d+L, rating", plan)
    assert df.collect() == report
