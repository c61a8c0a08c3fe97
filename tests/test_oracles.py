"""Every query with a SQL statement of its result is compared with DuckDB,
on the small tables and on the dirty copy with nulls and repeated keys."""

import os

import pytest

from cfspark.plans import  feed, streams

from conftest import compare_with_sql, data_root


@pytest.mark.parametrize("query", ["stream_item_counts", "stream_dedupe_events", "ingest_rating_events_stream"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_matches_batch_sql(spark, scale, query):
    folder = os.path.join(data_root(), scale)
    df = getattr(streams, query)(spark, folder)
    compare_with_sql(df, getattr(streams, query.upper() + "_SQL"), folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_monthly_trends_equal_batch(spark, scale):
    folder = os.path.join(data_root(), scale)
    compare_with_sql(streams.stream_monthly_trends(spark, folder), feed.RATING_TRENDS_MONTHLY_SQL, folder)
