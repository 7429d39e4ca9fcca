from pyspark.sql import functions as F

from souk.functions.values import date_key, decimal_or_null, is_invalid, timestamp_or_null, whole_or_null


def test_decimal_text(spark):
    # Made-up delivered texts for the test, including deliberately malformed numbers.
    rows = [("45.90",), (" 4",), ("5.0",), ("-1e3",), (".5",), ("R$ 45,90",), ("45,90",), ("N/A",),
            ("x",), ("",), (None,), ("1.5d",), ("NaN",), ("+7",)]
    df = spark.createDataFrame(rows, "v string").select(decimal_or_null("v").alias("d"))
    got = [r.d for r in df.collect()]
    assert got == [45.9, 4.0, 5.0, -1000.0, 0.5, None, None, None, None, None, None, None, None, 7.0]


def test_timestamp_text(spark):
    rows = [("2021-01-02 14:12:58",), ("0000-00-00 00:00:00",), ("n/a",), ("2021-01-02",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(timestamp_or_null("v").cast("string").alias("t"), is_invalid("v", "timestamp").alias("bad")).collect()
    assert [r.t for r in got] == ["2021-01-02 14:12:58", None, None, None, None]
    assert [r.bad for r in got] == [False, True, True, True, False]


def test_whole_number_and_date_key(spark):
    df = spark.createDataFrame([("3",), (" 12 ",), ("x",), ("0",), ("2.5",)], "v string")
    assert [r[0] for r in df.select(whole_or_null("v")).collect()] == [3, 12, None, 0, None]
    d = spark.range(1).select(date_key(F.lit("2023-07-09").cast("date")).alias("k")).first().k
    assert d == 20230709


def test_decimal_text_agrees_with_python_parsing(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
    number = st.builds(
        lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
        st.sampled_from(["", "+", "-"]),
        digits,
        st.one_of(st.just(""), digits.map(lambda d: "." + d)),
        st.one_of(st.just(""), st.builds(lambda s, d: f"e{s}{d}", st.sampled_from(["", "-", "+"]), st.integers(0, 20))),
        st.sampled_from(["", " ", "  "]),
    )

    @settings(max_examples=5, deadline=None)
    @given(st.lists(number, min_size=50, max_size=50))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "v string").select(decimal_or_null("v").alias("d"))
        got = [r.d for r in df.collect()]
        assert got == [float(t) for t in texts]

    check()
