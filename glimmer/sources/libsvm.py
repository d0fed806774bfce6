"""LIBSVM text lines to labelled dense vectors.

A valid line, after trimming, is a label (0, 1 or 2, written ``1`` or ``1.0``)
followed by ``index:value`` pairs separated by spaces, indices 1..n strictly
increasing and values finite decimals. Missing indices are 0. Everything else
(empty lines, comments, ``?`` labels, ``nan`` values, unordered indices) is
set aside rather than failing the load.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_labelled(lines: DataFrame, num_features: int = 4, classes: int = 3
                   ) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``: valid rows are ``(line_id, label double, features
    vector)``; invalid rows are ``(line_id, line)``."""
    labels = "|".join(str(c) for c in range(classes))
    pattern = rf"^({labels})(\.0+)?( +[0-9]+:{_NUMBER})*\z"
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    shaped = lines.select("line_id", "line", text.alias("_t"), text.rlike(pattern).alias("_ok"))
    tokens = F.split(F.col("_t"), " +")
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1)))
    pairs = F.when(F.size(tokens) > 1, pairs).otherwise(F.array().cast("array<string>"))
    parsed = shaped.withColumn("_pairs", pairs).select(
        "line_id", "line", "_ok", "_t",
        F.transform("_pairs", lambda p: F.substring_index(p, ":", 1).try_cast("int")).alias("_idx"),
        F.transform("_pairs", lambda p: F.substring_index(p, ":", -1).try_cast("double")).alias("_val"),
    )
    increasing = F.col("_idx") == F.array_sort(F.array_distinct("_idx"))
    in_range = F.forall("_idx", lambda i: F.coalesce((i >= 1) & (i <= num_features), F.lit(False)))
    finite = F.forall("_val", lambda v: F.abs(v) < F.lit(float("inf")))
    good = F.col("_ok") & increasing & in_range & finite
    valid = parsed.where(good)
    values = F.map_from_arrays("_idx", "_val")
    dense = F.array(*[F.coalesce(F.element_at(values, j), F.lit(0.0)) for j in range(1, num_features + 1)])
    out = valid.select(
        "line_id",
        F.substring_index("_t", " ", 1).cast("double").alias("label"),
        array_to_vector(dense).alias("features"))
    invalid = parsed.where(~good).select("line_id", "line")
    return out, invalid


def read_libsvm(spark, path: str, num_features: int = 4) -> DataFrame:
    """LIBSVM files read by Spark's ``libsvm`` source: ``(label, features)``
    with sparse vectors. Use :func:`parse_labelled` for text that may hold
    malformed lines, which that source rejects as a whole."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
