"""Mixing sources to target weights with whole documents.

Each source is to fill a share of the mix, counted in words, so each of its
documents is wanted a fractional number of times. The whole part is taken as it
is. The fractions are rounded by pairs: two documents exchange expected words, by a
coin that keeps every document's expectation, until one of them is in or out; the
other meets the next document. Groups of documents do this side by side, each
leaves one open document, and those meet again in groups, up a reduction tree. A
source's words therefore miss their target by less than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glimmer.llm.tasks import spread, written

#: Documents that meet in one group of the tree.
GROUP = 64


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """(source, documents, source_size, target) from rows of (source, size).

    Sources in code point order, null last, take ``weights`` in turn and share the
    total size by them. No target exceeds ``most_copies`` times its source's size;
    what is cut off goes to the other sources by weight. The windows run over one
    row for each source, not over documents.
    """
    sources = sized.groupBy("source").agg(F.count_if(F.col("size") > 0).alias("documents"),
                                          F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (nth % len(weights) + 1).cast("int"))
    limit = most_copies * F.col("source_size")
    # Sources reach their limit in the order of limit / weight; "level" is the size per
    # weight that is left for a source and those after it if all before it are at theirs.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    is_open = F.col("limit") / F.col("weight") > F.col("level")
    return (sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
            .withColumn("common", F.max(F.when(is_open, F.col("level"))).over(everything))
            .select("source", "documents", "source_size",
                    F.when(is_open, F.col("weight") * F.col("common")).otherwise(F.col("limit")).cast("double")
                    .alias("target")))


def _meet(state: Column, document: Column) -> Column:
    """The open document of ``state`` and ``document`` exchange expected words until one is decided."""
    one, two = state["open"], document
    words = one["words"] + two["words"]
    least = F.greatest(F.lit(0.0), words - two["size"])
    most = F.least(one["size"].cast("double"), words)
    coin = F.xxhash64(F.lit(1), one["id"], one["size"], two["id"], two["size"]).bitwiseAND(F.lit(2**53 - 1)) / 2.0**53
    first_grows = coin * (most - least) < one["words"] - least
    first_in, second_in = words >= one["size"], words >= two["size"]
    first_decided = F.when(first_grows, first_in).otherwise(~second_in)
    taken = F.when(first_grows, first_in).otherwise(second_in)

    def with_words(row: Column, left: Column) -> Column:
        return F.struct(row["order"].alias("order"), row["id"].alias("id"), row["row"].alias("row"),
                        row["size"].alias("size"), left.alias("words"))

    left = words - F.when(taken, F.when(first_decided, one["size"]).otherwise(two["size"])).otherwise(F.lit(0))
    decided = F.struct(F.when(first_decided, one["row"]).otherwise(two["row"]).alias("row"), taken.alias("taken"))
    return F.struct(F.when(first_decided, with_words(two, left)).otherwise(with_words(one, left)).alias("open"),
                    F.concat(state["decided"], F.array(decided)).alias("decided"))


def mix(documents: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
        weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3, row_column: str | None = None) -> DataFrame:
    """How often the mix takes each row: (row, id, size, source_size, target, copies).

    ``row`` is a number given here, or that in ``row_column``, which must then differ
    from row to row; it tells apart rows that repeat an id. Sizes are words
    between ASCII white space, 0 for null texts, which are never taken. The result
    depends only on the ids, sources and sizes, so a rerun agrees.
    """
    row = F.monotonically_increasing_id() if row_column is None else F.col(row_column)
    sized = written(documents.select(
        row.cast("long").alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")),
        "sized")
    targets = written(source_targets(sized, weights, most_copies), "targets")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    wanted = (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("whole", F.floor(copies)).withColumn("part", copies - F.floor(copies)))

    # rows without an id are told apart, so that they don't all meet in one group
    document = F.struct(spread(F.lit(2), "id", "size", F.when(F.col("id").isNull(), F.col("row"))).alias("order"), F.col("id"), F.col("row"), F.col("size"),
                        (F.col("part") * F.col("size")).alias("words"))
    level = wanted.where("part > 0").select("source", "documents", document.alias("document"))
    largest = targets.agg(F.max("documents")).first()[0] or 0
    decisions = []
    while largest > 0:
        groups = F.ceil(F.col("documents") / GROUP)
        met = (level.groupBy("source", groups.alias("groups"), (F.col("document.order") % groups).alias("group"))
               .agg(F.array_sort(F.collect_list("document")).alias("all")))
        start = F.struct(F.col("all")[0].alias("open"),
                         F.array().cast("array<struct<row: bigint, taken: boolean>>").alias("decided"))
        met = written(met.select("source", "groups", F.aggregate(
            F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(1))), start, _meet).alias("end")), "rounded")
        decisions.append(met.select(F.inline("end.decided")))
        # the last open document of a source is in if at least half of it is wanted
        last = F.col("end.open")
        decisions.append(met.where("groups = 1").select(last["row"].alias("row"),
                                                        (2 * last["words"] >= last["size"]).alias("taken")))
        following = last.withField("order", spread(F.lit(2 + len(decisions)), last["id"], last["size"]))
        level = met.where("groups > 1").select("source", F.col("groups").alias("documents"),
                                               following.alias("document"))
        largest = -(-largest // GROUP) if largest > GROUP else 0
    extra = wanted.select("row").limit(0).withColumn("taken", F.lit(True))
    for decided in decisions:
        extra = extra.union(decided)
    return (wanted.join(extra, "row", "left")
            .select("row", "id", "size", "source_size", "target",
                    (F.col("whole") + F.coalesce(F.col("taken"), F.lit(False)).cast("long")).alias("copies")))
