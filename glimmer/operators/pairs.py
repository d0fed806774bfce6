"""Comparisons of image pairs: own variances, their gap, and side-by-side series.

Input rows are ``(pair keys..., a array<int>, b array<int>)``; everything is a
built-in array expression, so pairs never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.functions.profiles import floored_variance, profile_difference


def compare_pairs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``var_a``, ``var_b`` (floored variances) and ``distance``, the floored
    variance of the element-wise difference ``a - b``."""
    return pairs.select(
        *keys,
        floored_variance(F.col("a")).alias("var_a"),
        floored_variance(F.col("b")).alias("var_b"),
        floored_variance(profile_difference(F.col("a"), F.col("b"))).alias("distance"),
    )


def variance_gap(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``gap = V(a) - V(b)``, a signed measure of two profiles' own variances."""
    return pairs.select(*keys, (floored_variance(F.col("a")) - floored_variance(F.col("b")))
                        .alias("gap"))


def profile_series(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per pair and position: ``(keys..., position, a, b)``."""
    return pairs.select(*keys, F.posexplode(F.arrays_zip("a", "b")).alias("position", "ab")) \
        .select(*keys, F.col("position").cast("int").alias("position"),
                F.col("ab.a").alias("a"), F.col("ab.b").alias("b"))
