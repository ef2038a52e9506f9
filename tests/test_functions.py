"""Column builders on small hand-made values, including odd ones."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from driftpanel.functions.rates import per_capita_rate
from driftpanel.functions.text import normalize_key, parse_decimal, quote_count, split_csv_line, unquote


def one(spark, column, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(column).collect()]


def test_keys(spark):
    got = one(spark, normalize_key(F.col("v")), ["1001", " 01001 ", "", "123456", "\t01001 ", None, "1 2", "　"])
    assert got == ["01001", "01001", None, "123456", "01001", None, "001 2", None]


def test_decimals(spark):
    cells = ["1e3", "+5", ".5", " 10 ", "5.", "-2.25", ".", "", "NA", "NaN", "inf", "1,234", "1d", "1e40", "-", "*", "n/a", "1_000", "0.0000000005"]
    got = one(spark, parse_decimal(F.col("v")), cells)
    want = ["1000", "5", "0.5", "10", "5", "-2.25", None, None, None, None, None, None, None, None, None, None, None, None, "0.000000001"]
    assert got == [None if w is None else Decimal(w) for w in want]


def test_rate_examples(spark):
    df = spark.createDataFrame(
        [(2, 4111), (6, 2557), (1, 80000), (0, 5000), (3, 0), (3, -10), (1, None)], "n int, p int"
    ).select(F.col("n").cast("decimal(38,9)").alias("n"), F.col("p").cast("decimal(38,9)").alias("p"))
    got = [r[0] for r in df.select(per_capita_rate("n", "p")).collect()]
    assert got == [Decimal("4.87"), Decimal("23.47"), Decimal("0.13"), Decimal("0.00"), None, None, None]
    one_step = [r[0] for r in df.select(per_capita_rate("n", "p", two_step=False)).collect()]
    assert one_step[0] == Decimal("4.86") and one_step[1] == Decimal("23.46")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7), st.integers(0, 9)), min_size=1, max_size=30))
def test_rate_matches_exact_arithmetic(spark, pairs):
    rows = [(Decimal(n) / 10, Decimal(p) + Decimal(f) / 10) for n, p, f in pairs]
    df = spark.createDataFrame(rows, "n decimal(38,9), p decimal(38,9)")
    got = [r[0] for r in df.select(per_capita_rate("n", "p")).collect()]
    assert got == [brute.rate(n, p) for n, p in rows]


LINES = [
    "a,,b",
    "a,",
    "",
    ",lead",
    '"x,y","he said ""hi""",3',
    '1,"open,quote,rest',
    ' 01001 \t,"a""",',
    '"",""""',
    'mid"quote,x',
]


@pytest.mark.parametrize("line", LINES)
def test_split_matches_model(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(split_csv_line(F.col("line")).alias("f"), quote_count(F.col("line")).alias("q")).first()
    fields, open_quote = brute.split_fields(line)
    assert row.f == fields
    assert (row.q % 2 == 1) == open_quote
    unq = df.select(F.transform(split_csv_line(F.col("line")), unquote).alias("u")).first().u
    assert unq == [brute.unquote(f) for f in fields]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab, "\t é', max_size=12), min_size=1, max_size=8))
def test_split_matches_model_on_random_lines(spark, parts):
    line = ",".join(parts)
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_csv_line(F.col("line"))).first()[0] == brute.split_fields(line)[0]


def test_nine_place_rounding_is_half_away_from_zero():
    with localcontext() as ctx:
        ctx.prec = 50
        assert (Decimal(2) / Decimal(4111)).quantize(Decimal("1e-9"), ROUND_HALF_UP) == Decimal("0.000486500")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 2000))), min_size=1, max_size=1500), st.booleans())
def test_competition_rank_across_value_ranges(spark, rows, ascending):
    from driftpanel.operators.analytics import competition_rank

    df = spark.createDataFrame(rows, "g string, v int")
    got = Counter((r.g, r.v, r.rank) for r in competition_rank(df, ["g"], "v", ascending).collect())
    want = Counter(
        (g, v, None if v is None else 1 + sum(1 for h, w in rows if h == g and w is not None and (w < v if ascending else w > v)))
        for g, v in rows
    )
    assert got == want


def test_values_of_any_size_never_stop_a_total_or_rate(spark):
    from decimal import Decimal

    from driftpanel.functions.rates import null_safe_total, per_capita_rate

    cells = [("1e21", "2", "1e21"), ("1e27", None, "5"), ("9e28", "9e28", "9e28"), ("2", "0", "4111")]
    frame = spark.createDataFrame([tuple(None if c is None else Decimal(c) for c in row) for row in cells], "a decimal(38,9), b decimal(38,9), p decimal(38,9)")
    got = frame.withColumn("t", null_safe_total(["a", "b"])).withColumn("r", per_capita_rate("t", "p")).select("t", "r").collect()
    assert [r.t for r in got] == [Decimal(10**21 + 2), Decimal(10**27), None, Decimal(2)]
    assert [r.r for r in got] == [Decimal(10000), None, None, Decimal("4.87")]
