"""CSV field splitting and number grammars, against Python's csv module and hand cases."""

from __future__ import annotations

import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanrisk.functions.csv_fields import csv_fields
from loanrisk.functions.numbers import (
    DOUBLE_TEXT,
    INTEGER_TEXT,
    ISO_DATE,
    double_core,
    integer_core,
    parse_bigint,
    parse_double,
    parse_iso_date,
)


def split_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = df.select("i", csv_fields(F.col("value")).alias("f")).collect()
    return {r.i: list(r.f) for r in got}


def test_hand_cases(spark):
    cases = {
        "": [""],
        "   ": ["   "],
        "a,": ["a", ""],
        'a,"b,c': ["a", "b,c"],
        '"a""b,c': ['a"b,c'],
        '"ab"c,d': ["abc", "d"],
        '"abc""': ['abc"'],
        '1,"c,2",100,5,12,2024-01-01': ["1", "c,2", "100", "5", "12", "2024-01-01"],
        'x,"q ""w"" e",z': ["x", 'q "w" e', "z"],
        'a,b"c,d': ["a", 'b"c', "d"],
    }
    got = split_all(spark, list(cases))
    for i, (text, expected) in enumerate(cases.items()):
        assert got[i] == expected, text


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"', min_size=1, max_size=12), min_size=20, max_size=20))
def test_matches_python_csv(spark, texts):
    got = split_all(spark, texts)
    for i, text in enumerate(texts):
        assert got[i] == next(csv.reader([text])), text


def test_number_grammars(spark):
    texts = ["12", " 12.5 ", " 12 ", "-0", "1e3", "1.8135e+04", ".5", "5.", "nan", "-NaN", "inf",
             "-Infinity", "1e400", "12d", "0x1p3", "1_000", "abc", "", "7,5%", "+3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_double(F.col("t")).alias("d"), parse_bigint(F.col("t")).alias("n")).collect()
    doubles = [r.d for r in got]
    assert doubles[:8] == [12.0, 12.5, 12.0, -0.0, 1000.0, 18135.0, 0.5, 5.0]
    assert all(d != d for d in doubles[8:10])
    assert doubles[10:13] == [float("inf"), float("-inf"), float("inf")]
    assert doubles[13:19] == [None] * 6
    assert doubles[19] == 3.0 and doubles[20] is None
    ints = [r.n for r in got]
    assert ints[0] == 12 and ints[1] is None and ints[2] == 12 and ints[3] == 0
    assert ints[19] == 3 and ints[20] is None


def test_dates(spark):
    texts = ["2024-01-05", "2024-02-30", "31/12/2024", "20240105", "soon", "", " 2024-01-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_iso_date(F.col("t")).alias("d")).collect()]
    assert str(got[0]) == "2024-01-05"
    assert got[1:] == [None] * 6


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.-+eE nafi", min_size=0, max_size=8), min_size=30, max_size=30))
def test_fast_path_agrees_with_grammar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        double_core(F.col("t")).alias("d"),
        F.regexp_extract("t", DOUBLE_TEXT, 1).alias("d_full"),
        integer_core(F.col("t")).alias("n"),
        F.regexp_extract("t", INTEGER_TEXT, 1).alias("n_full"),
    ).collect()
    for text, row in zip(texts, got):
        assert (row.d, row.n) == (row.d_full, row.n_full), text


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-/ a", min_size=8, max_size=11), min_size=30, max_size=30))
def test_date_shape_matches_pattern(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        parse_iso_date(F.col("t")).alias("d"),
        F.when(F.col("t").rlike(ISO_DATE), F.col("t").try_cast("date")).alias("d_pattern"),
    ).collect()
    for text, row in zip(texts, got):
        assert row.d == row.d_pattern, text
