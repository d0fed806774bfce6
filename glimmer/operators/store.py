"""The image store: a write log of cell puts folded into current cells.

The log has one row per put, ``(put_id, row_key, column_name, value, version)``.
A cell keeps one version: the put with the greatest ``version`` wins, ties to
the greater ``put_id``. Folding is a ``groupBy`` with ``max(struct(...))``, which
Spark aggregates partially on the map side, so a stem that holds a large share
of all puts (a camera default name) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.functions.names import IMAGE_NAME_PATTERN
from glimmer.functions.profiles import parse_profile

FEATURE_COLUMN = "data:feature"
DECLARED_FAMILIES = ("data", "feature")


def _latest(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per key, the row with the greatest (version, put_id)."""
    best = F.max(F.struct("version", "put_id", *payload)).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, "best.*")


def compact_features(puts: DataFrame, column: str = FEATURE_COLUMN) -> DataFrame:
    """Current profile of every stem: ``(row_key, feature, valid, version, put_id)``.

    Only puts to ``column`` count. The current put's value is parsed; an invalid
    current value gives ``feature`` NULL and ``valid`` false, and is not
    replaced by an older valid one.
    """
    current = _latest(puts.where(F.col("column_name") == column), ["row_key"], ["value"])
    parsed = parse_profile(F.col("value"))
    return current.select(
        "row_key",
        parsed["feature"].alias("feature"),
        parsed["reason"].isNull().alias("valid"),
        "version",
        "put_id",
    )


def invalid_feature_puts(puts: DataFrame, column: str = FEATURE_COLUMN) -> DataFrame:
    """Every distinct put to ``column`` whose value is not a valid profile,
    with the ``reason`` (null, malformed, length or range)."""
    distinct = puts.where(F.col("column_name") == column) \
        .select("put_id", "row_key", "version", "value").dropDuplicates(["put_id"])
    return distinct.select("put_id", "row_key", "version",
                           parse_profile(F.col("value"))["reason"].alias("reason")) \
        .where(F.col("reason").isNotNull())


def split_column_name(column_name):
    """``(family, qualifier)`` of ``family:qualifier``, split at the first colon."""
    at = F.instr(column_name, ":")
    family = F.when(at > 0, F.substring_index(column_name, ":", 1)).otherwise(column_name)
    qualifier = F.when(at > 0, F.call_function("substring", column_name, at + 1)) \
        .otherwise(F.lit(""))
    return family, qualifier


def upsert_cells(puts: DataFrame, families: tuple[str, ...] = DECLARED_FAMILIES
                 ) -> tuple[DataFrame, DataFrame]:
    """Apply a put log to a one-version cell store.

    Returns ``(cells, rejected)``: the current ``(row_key, family, qualifier,
    value, version)`` of every cell, and the puts into undeclared families.
    Applying the same log again gives the same cells.
    """
    family, qualifier = split_column_name(F.col("column_name"))
    typed = puts.select("put_id", "row_key", "column_name", "value", "version",
                        family.alias("family"), qualifier.alias("qualifier"))
    declared = F.col("family").isin(list(families))
    rejected = typed.where(~declared).dropDuplicates(["put_id"])
    cells = _latest(typed.where(declared), ["row_key", "family", "qualifier"], ["value"]) \
        .select("row_key", "family", "qualifier", "value", "version")
    return cells, rejected


def upsert_features(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the rows of ``store`` whose ``row_key`` is in ``updates``; other
    stems stay as they are. Both sides share the store's columns."""
    kept = store.join(updates.select("row_key"), "row_key", "left_anti")
    return kept.unionByName(updates)


def lookup_features(names: DataFrame, store: DataFrame, pattern: str = IMAGE_NAME_PATTERN
                    ) -> DataFrame:
    """For every distinct accepted file name: ``(name, found, feature)``.

    ``found`` is true when the stem has a store row, valid or not; ``feature``
    is NULL unless the row is valid. Stems compare case-sensitively.
    """
    accepted = names.where(F.col("name").rlike(pattern)).select("name").distinct() \
        .withColumn("row_key", F.substring_index("name", ".", 1))
    hits = store.select("row_key", "feature", "valid", F.lit(True).alias("hit"))
    return accepted.join(hits, "row_key", "left").select(
        "name",
        F.coalesce("hit", F.lit(False)).alias("found"),
        F.when(F.col("valid"), F.col("feature")).alias("feature"),
    )


def lookup_images(stems: DataFrame, blobs: DataFrame, ext: str = "jpg") -> DataFrame:
    """For every distinct stem: ``(row_key, found, content)`` from the blob
    store under ``(stem, ext)``; an empty stored file is found with empty bytes."""
    keys = stems.select("row_key").distinct()
    hits = blobs.where(F.col("ext") == ext).select("row_key", "content", F.lit(True).alias("hit"))
    return keys.join(hits, "row_key", "left").select(
        "row_key", F.coalesce("hit", F.lit(False)).alias("found"), "content")
