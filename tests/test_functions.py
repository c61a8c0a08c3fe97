import pytest
from pyspark.sql import functions as F

from cfspark.functions import fixed_decimals, half_up_units, score_text, utc_instant, utc_month_start
from cfspark.functions.text import all_digits, is_decimal


def _one(spark, expr, values, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_half_up_units_uses_the_exact_binary_value(spark):
    # 0.00015 is stored as 0.000149999..., 1.005 as 1.00499999..., 0.03125 is an exact half.
    got = _one(spark, lambda c: half_up_units(c, 4), [0.00015, 0.03125, -0.03125, 0.56789, None])
    assert got == [1, 313, -313, 5679, None]
    assert _one(spark, lambda c: half_up_units(c, 2), [1.005, 2.675, 0.125])[:3] == [100, 267, 13]


def test_half_up_units_on_six_decimals_near_one(spark):
    got = _one(spark, lambda c: half_up_units(c, 6), [0.9999999999999998, 1.0000000000000002, 0.9999995, -0.5])
    assert got == [1000000, 1000000, 1000000, -500000]


def test_fixed_decimals(spark):
    got = _one(spark, lambda c: fixed_decimals(c, 4), [1.0, -1.0, 0.6125, 0.00015, 12.34565, -0.00001, None])
    assert got == ["1.0000", "-1.0000", "0.6125", "0.0001", "12.3456", "-0.0000", None]


def test_score_text(spark):
    assert _one(spark, score_text, [70.0, 70.5, 0.0, -1.0, 100.0]) == ["70", "70.5", "0", "-1", "100"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_event_time_is_utc_whatever_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = [" 2005-03-07 14:09:39  ", "0000-00-00 00:00:00", "2005-02-29 10:00:00", "21:13:58", "", None,
                 "2002/01/25 19:31", "2004-02-29 23:59:59"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select(
            F.unix_seconds(utc_instant("t")).alias("e"), F.unix_seconds(utc_month_start("t")).alias("m")
        ).collect()
        assert [r.e for r in rows] == [1110204579, None, None, None, None, None, None, 1078099199]
        assert [r.m for r in rows] == [1109635200, None, None, None, None, None, None, 1075593600]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rounding_agrees_with_decimal_on_random_doubles(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = []

    @settings(max_examples=400, derandomize=True, database=None)
    @given(
        st.one_of(
            st.floats(min_value=-1000, max_value=1000, allow_nan=False),
            # exact halves at four and six places: odd multiples of 1/32 and 1/128
            st.integers(-5000, 5000).map(lambda n: (2 * n + 1) / 32.0),
            st.integers(-5000, 5000).map(lambda n: (2 * n + 1) / 128.0),
        )
    )
    def collect(x):
        values.append(x)

    collect()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", half_up_units("x", 6).alias("u6"), fixed_decimals("x", 4).alias("f4")).collect()
    for r in rows:
        d = Decimal(r.x)
        assert r.u6 == int(d.scaleb(6).quantize(Decimal(1), rounding=ROUND_HALF_UP)), r.x
        q4 = d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        expected = ("-" if r.x < 0 else "") + format(abs(q4), "f")
        assert r.f4 == expected, (r.x, r.f4, expected)


def test_scores_print_as_plain_decimals_that_read_back(spark):
    values = [0.0005, 70.5, 12345678.5, 70.0, 1e-7, -0.25]
    texts = [r.t for r in spark.createDataFrame([(v,) for v in values], "x double").select(score_text("x").alias("t")).collect()]
    assert texts == ["0.0005", "70.5", "12345678.5", "70", "0.0000001", "-0.25"]


def test_numbers_before_an_inner_line_break_are_rejected(spark):
    df = spark.createDataFrame([("10\r",), ("10\n",), ("10",)], "t string")
    assert [tuple(r) for r in df.select(all_digits("t"), is_decimal("t")).collect()] == [(False, False)] * 2 + [(True, True)]
