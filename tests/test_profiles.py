"""Profile text, distances and variances on literal cases."""

import pytest
from pyspark.sql import functions as F

from glimmer.functions import profiles as prof

# (differences, floored distance, exact distance)
DIFFERENCE_CASES = [
    ([10] * 30, 0, 0.0),                       # a brightness shift cancels
    ([5, -5] * 15, 0, 25.0),                   # every term is floored
    ([6, -6] * 15, 30, 36.0),                  # smallest deviation that counts
    (list(range(30)), 63, 74.916667),          # general case
    ([6] + [0] * 29, 1, 1.16),                 # asymmetry ...
    ([-6] + [0] * 29, 0, 1.16),                # ... the mean floors to -1
]


@pytest.mark.parametrize("diff,floored,exact", DIFFERENCE_CASES)
def test_variance_of_difference(spark, diff, floored, exact):
    base = [100] * 30
    a = [b + d for b, d in zip(base, diff)]
    df = spark.createDataFrame([(a, base)], "a array<int>, b array<int>")
    d = prof.profile_difference(F.col("a"), F.col("b"))
    row = df.select(prof.floored_variance(d).alias("v"), prof.exact_variance(d).alias("e")).first()
    assert row.v == floored
    assert row.e == pytest.approx(exact, abs=1e-6)


@pytest.mark.parametrize("diff,floored,exact", DIFFERENCE_CASES)
def test_column_form_matches_array_form(spark, diff, floored, exact):
    cols = [F.lit(x).alias(f"a{i}") for i, x in enumerate(diff)] + \
           [F.lit(0).alias(f"b{i}") for i in range(30)]
    df = spark.range(1).select(*cols)
    row = prof.with_pair_distances(df, "a", "b", floored="f", numerator="n").first()
    assert row.f == floored
    assert row.n / 900 == pytest.approx(exact, abs=1e-6)


def _ints(n, start=0):
    return ", ".join(str(start + i) for i in range(n))


PARSE_CASES = [
    (f"[{_ints(30, 100)}]", None),
    (f"  [{_ints(30, 100)}]\n", None),                       # padded with white space
    ("[" + ",".join(str(100 + i) for i in range(30)) + "]", None),   # no spaces
    (None, "null"),
    ("", "malformed"),
    ("Error", "malformed"),
    (f"[{_ints(30, 100)}"[:-5], "malformed"),                # truncated
    ("[" + ", ".join(["12.0"] * 30) + "]", "malformed"),     # decimals
    (f"[{_ints(29, 100)}]", "length"),
    (f"[{_ints(31, 100)}]", "length"),
    (f"[{_ints(29, 100)}, 256]", "range"),
    (f"[{_ints(29, 100)}, -1]", "range"),
]


@pytest.mark.parametrize("text,reason", PARSE_CASES)
def test_parse_profile(spark, text, reason):
    df = spark.createDataFrame([(text,)], "value string")
    row = df.select(prof.parse_profile(F.col("value")).alias("p")).first().p
    assert row.reason == reason
    if reason is None:
        assert row.feature == list(range(100, 130))
    else:
        assert row.feature is None


def test_format_round_trip(spark):
    df = spark.createDataFrame([(list(range(30)),)], "feature array<int>")
    text = df.select(prof.format_profile(F.col("feature")).alias("t")).first().t
    assert text == "[" + ", ".join(str(i) for i in range(30)) + "]"
    back = spark.createDataFrame([(text,)], "value string") \
        .select(prof.parse_profile(F.col("value")).alias("p")).first().p
    assert back.feature == list(range(30))
