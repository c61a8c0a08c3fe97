"""Complete lists, changes after a feed, comparison of recommenders, strict log loading and the monthly backtest."""

import os

import pytest
from cfspark.plans import factor_model
from cfspark.sources.piped_log import load_exact_piped_blocks, piped_log_blocks

from conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monthly_backtest_predicts_known_users_and_items(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = factor_model.als_backtest_by_month(spark, folder).collect()
    assert_same_rows([r[:4] for r in rows], duck(factor_model.BACKTEST_MONTHS_SQL, folder)[1], rel=1e-6)
    assert all((r.rmse is None) == (r.n_rows == 0) and (r.rmse is None or 0 <= r.rmse < 2) for r in rows)


def test_strict_load_fails_on_a_broken_block(spark):
    # Made-up log: user 1's block is right, user 2's is a line short, user 3's holds a blank line.
    text = ["1|2", "10 | 70 | 1 | 10:00:00", "11|-1|1|10:00:00", "2|2", "10|5|1|10:00:00", "3|2", "12|7|1|1:00", "", "4|0"]
    lines = spark.createDataFrame([(n, "a", n, line) for n, line in enumerate(text, 1)], "line_id long, file_name string, line_no long, line string")
    for chunk_lines in (2, 1 << 20):
        rows = load_exact_piped_blocks(lines, chunk_lines=chunk_lines).collect()
        assert sorted(map(tuple, rows)) == [("a", 2, 1, 10, 70.0), ("a", 3, 1, 11, -1.0)]
        blocks = piped_log_blocks(lines, chunk_lines).orderBy("header_line").collect()
        assert [(b.user_id, b.stated, b.n_lines, b.exact) for b in blocks] == [
            (1, "2", 2, True), (2, "2", 1, False), (3, "2", 2, False), (4, "0", 0, True),
        ]
    with pytest.raises(ValueError, match="states '2' ratings"):
        load_exact_piped_blocks(lines, strict=True)
    assert load_exact_piped_blocks(lines.filter("line_no < 4"), strict=True).count() == 2
