"""Row-brightness profiles: text form, array form and the distances between them.

A profile is 30 integers, one floored mean gray value per image row. The store
keeps it as printed text, ``[v1, v2, ..., v30]``.

Distances, for ``d = a - b`` over the 30 positions:

* floored variance ``V(d) = sum(floor((d_i - m)^2 / 30))`` with
  ``m = floor(sum(d) / 30)``: every term and the mean are floored, so small
  deviations count 0 and the measure is not symmetric in ``a`` and ``b``;
* exact population variance ``(30 * sum(d_i^2) - (sum d_i)^2) / 900``, whose
  integer numerator orders pairs exactly.

Both are 0 for a uniform brightness shift. The hot path (many pairs) uses the
``*_cols`` forms, which spell the sums out over 30 plain columns so the whole
expression stays inside whole-stage code generation; the array forms use
higher-order functions and suit per-row work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_LENGTH = 30
MAX_LEVEL = 255

# '[' then integers separated by commas (optional white space), then ']'.
_LIST_OF_INTEGERS = r"^\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]$"
_EDGE_SPACE = r"^\s+|\s+$"


def parse_profile(value: Column) -> Column:
    """Parse profile text into ``struct<feature array<int>, reason string>``.

    ``reason`` is NULL for a valid profile, else one of ``null`` (no value),
    ``malformed`` (not a bracketed list of integers), ``length`` (not 30
    integers) or ``range`` (a value outside 0..255). ``feature`` is set only for
    valid text.
    """
    text = F.regexp_replace(value, _EDGE_SPACE, "")
    is_list = text.rlike(_LIST_OF_INTEGERS)
    inner = F.regexp_replace(text, r"[\[\]\s]", "")
    items = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ","))
    numbers = F.transform(items, lambda x: x.try_cast("bigint"))
    in_range = F.forall(numbers, lambda x: x.isNotNull() & (x >= 0) & (x <= MAX_LEVEL))
    reason = (
        F.when(value.isNull(), F.lit("null"))
        .when(~is_list, F.lit("malformed"))
        .when(F.size(items) != PROFILE_LENGTH, F.lit("length"))
        .when(~in_range, F.lit("range"))
    )
    feature = F.when(reason.isNull(), F.transform(numbers, lambda x: x.cast("int")))
    return F.struct(feature.alias("feature"), reason.alias("reason"))


def format_profile(feature: Column) -> Column:
    """Print a profile as ``[v1, v2, ..., v30]`` (comma and one space)."""
    return F.concat(F.lit("["), F.array_join(F.transform(feature, lambda x: x.cast("string")), ", "),
                    F.lit("]"))


def profile_difference(a: Column, b: Column) -> Column:
    """Element-wise ``a - b``; NULL when the lengths differ."""
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x - y))


def floored_variance(v: Column) -> Column:
    """``sum(floor((v_i - m)^2 / 30))`` with ``m = floor(sum(v) / 30)``, as BIGINT."""
    total = F.aggregate(v, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    mean = F.floor(total / F.lit(PROFILE_LENGTH))
    return F.aggregate(v, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.floor(((x - mean) * (x - mean)) / F.lit(PROFILE_LENGTH)))


def exact_variance_numerator(v: Column) -> Column:
    """``30 * sum(v_i^2) - (sum v_i)^2``: 900 times the population variance."""
    total = F.aggregate(v, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    squares = F.aggregate(v, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint") * x)
    return F.lit(PROFILE_LENGTH) * squares - total * total


def exact_variance(v: Column) -> Column:
    """Population variance of the values, as a double."""
    return exact_variance_numerator(v).cast("double") / F.lit(PROFILE_LENGTH * PROFILE_LENGTH)


def variance_gap(a: Column, b: Column) -> Column:
    """Signed measure ``V(a) - V(b)`` of two profiles' own floored variances."""
    return floored_variance(a) - floored_variance(b)


# ---- column-wise forms for pair scoring -------------------------------------
#
# Pair scoring spells the 30 terms out over plain columns so that it compiles
# into whole-stage generated code. The differences and their sum are projected
# first, so the mean is computed once per pair instead of inlined 30 times.

def _sum(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def with_pair_distances(pairs: DataFrame, a_prefix: str, b_prefix: str,
                        floored: str | None = "distance",
                        numerator: str | None = None,
                        keep: list[str] | None = None) -> DataFrame:
    """Floored variance of ``a - b`` (BIGINT) and/or the exact numerator
    ``30 * sum(d^2) - (sum d)^2`` for value columns ``a0..a29`` and ``b0..b29``.

    Returns the ``keep`` columns plus the requested measures. Every projection
    stays below Spark's field limit for whole-stage code generation, and all
    arithmetic is on integers.
    """
    n = PROFILE_LENGTH
    keep = list(keep or [])
    d = [f"_d{i}" for i in range(n)]
    diffs = [(F.col(f"{a_prefix}{i}") - F.col(f"{b_prefix}{i}")).cast("bigint").alias(d[i])
             for i in range(n)]
    out = pairs.select(*keep, *diffs)
    out = out.select(*keep, *d, F.expr(" + ".join(d)).alias("_dsum"))
    measures = []
    if numerator:
        squares = " + ".join(f"{c} * {c}" for c in d)
        measures.append(F.expr(f"{n} * ({squares}) - _dsum * _dsum").alias(numerator))
    if floored:
        # floor(sum / 30): integer division truncates toward zero, so negative
        # sums with a remainder step down by one.
        mean = f"(_dsum div {n} - CASE WHEN _dsum % {n} < 0 THEN 1 ELSE 0 END)"
        out = out.select("*", F.expr(mean).alias("_dmean"))
        # Squares are never negative, so integer division floors them.
        terms = " + ".join(f"(({c} - _dmean) * ({c} - _dmean)) div {n}" for c in d)
        measures.append(F.expr(terms).alias(floored))
    return out.select(*keep, *measures)
