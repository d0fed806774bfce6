"""Wide-row layout: names and profiles in numbered rows with one family per slot.

Image ``i`` (0-based, names in binary order) goes to row ``i div slots + 1`` and
slot ``i mod slots + 1``, and gives two cells in family ``CF<slot>``:
``Name<slot>`` (the file name) and ``Feature<slot>`` (the printed profile).

The global ordinal is computed without a single-task window: names are range
partitioned and sorted, each partition counts its rows, and the (small,
one-row-per-partition) table of counts gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glimmer.functions.profiles import format_profile
from glimmer.workspace import write_table

SLOTS_PER_ROW = 1000


def global_ordinal(df: DataFrame, order_col: str, work: str, partitions: int | None = None
                   ) -> DataFrame:
    """Add ``ordinal`` (0-based position in ``order_col`` order; values unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order_col).sortWithinPartitions(order_col) \
        .withColumn("_part", F.spark_partition_id()) \
        .withColumn("_row", F.monotonically_increasing_id())
    # Freeze the partitioning: counts and positions below must see the same rows.
    ranged = write_table(ranged, f"{work}/ranged")
    # The id holds the partition in its upper bits and the row number below bit 33.
    local = ranged.withColumn(
        "_local", F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part") \
        .withColumn("ordinal", F.col("_offset") + F.col("_local"))
    return out.drop("_part", "_row", "_local", "_offset")


def pack_wide_rows(profiles: DataFrame, work: str, slots: int = SLOTS_PER_ROW,
                   layout: str = "packed") -> DataFrame:
    """Cells ``(row_key, family, qualifier, value)`` from ``(name, profile)``.

    ``layout="replicated"`` instead writes image ``i`` to row ``i + 1`` in every
    one of the ``slots`` families.
    """
    numbered = global_ordinal(profiles, "name", work)
    text = format_profile(F.col("profile"))
    if layout == "packed":
        placed = numbered.select(
            (F.floor(F.col("ordinal") / slots) + 1).cast("string").alias("row_key"),
            (F.col("ordinal") % slots + 1).alias("slot"), "name", text.alias("text"))
    elif layout == "replicated":
        placed = numbered.select(
            (F.col("ordinal") + 1).cast("string").alias("row_key"),
            F.explode(F.sequence(F.lit(1), F.lit(slots))).alias("slot"), "name",
            text.alias("text"))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    family = F.concat(F.lit("CF"), F.col("slot").cast("string"))
    cells = F.array(
        F.struct(F.concat(F.lit("Name"), F.col("slot").cast("string")).alias("qualifier"),
                 F.col("name").alias("value")),
        F.struct(F.concat(F.lit("Feature"), F.col("slot").cast("string")).alias("qualifier"),
                 F.col("text").alias("value")),
    )
    return placed.select("row_key", family.alias("family"), F.explode(cells).alias("cell")) \
        .select("row_key", "family", "cell.qualifier", "cell.value")
