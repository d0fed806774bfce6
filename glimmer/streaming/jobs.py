"""Streaming jobs: each keeps a batch result current as its input arrives.

All four run with ``trigger(availableNow=True)`` (process what is there, then
stop; schedule them or switch to a processing-time trigger to run forever) and
a checkpoint, so a restart resumes after the last committed batch. Sinks are
``foreachBatch`` functions that write per-batch snapshots (see
:mod:`glimmer.streaming.snapshots`) or the touched buckets of a keyed table (see
:mod:`glimmer.streaming.buckets`): a retried batch overwrites its own
output and never adds rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.functions.profiles import parse_profile
from glimmer.operators import pixels, stocks
from glimmer.operators.store import FEATURE_COLUMN
from glimmer.plans import gallery
from glimmer.workspace import write_table
from glimmer.streaming.buckets import buckets_of, has_rows_table, merge_rows, replace_rows, stored_rows
from glimmer.streaming.snapshots import (
    batch_outputs,
    latest_snapshot,
    run_to_end,
    write_snapshot,
)


def _attempt(work: str, batch_id: int) -> str:
    return f"{work}/batches/{batch_id}-{uuid.uuid4().hex[:8]}"


# ---- uploads to matches -----------------------------------------------------

MATCH_SCHEMA = ("upload_id bigint, row_key string, distance bigint")


def match_upload_stream(uploads: DataFrame, store: DataFrame, out: str, checkpoint: str,
                        work: str, profile=gallery.probe_profiles) -> DataFrame:
    """Match every upload of a stream against the store's valid profiles, once.

    ``out/matches`` holds one row per distinct decodable upload, ``out/rejected`` the
    uploads that fail to decode. The stream's state remembers the ids already handled, so a
    redelivered upload is skipped and a batch costs the same however many came before. ``profile`` turns a
    batch of uploads into ``(upload_id, profile)`` (whole photo by default).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = _attempt(work, batch_id)
        fresh = write_table(batch, f"{attempt}/uploads")
        probes = profile(fresh, attempt)
        if probes.isEmpty():
            matches = spark.createDataFrame([], MATCH_SCHEMA)
        else:
            best = gallery.match_probes(probes, store, attempt)
            matches = best.select("upload_id", "row_key", F.col("metric").alias("distance"))
        write_snapshot(matches, f"{out}/matches", batch_id)
        rejected = spark.read.parquet(f"{attempt}/undecodable_uploads")
        write_snapshot(rejected, f"{out}/rejected", batch_id)

    run_to_end(uploads.select("upload_id", "content").dropDuplicates(["upload_id"]), sink, checkpoint)
    spark = uploads.sparkSession
    done = batch_outputs(spark, f"{out}/matches", schema=MATCH_SCHEMA)
    return done if done is not None else spark.createDataFrame([], MATCH_SCHEMA)


# ---- put log to feature store -------------------------------------------------

STORE_STATE = ("row_key string, version bigint, put_id bigint, value string")


def maintain_feature_store(puts: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep the current feature store while the put log streams in.

    The store at ``out/store`` remembers the winning put of each stem (greatest version, then
    put id). A batch is folded first, then only its stems are compared with the stored ones and
    replaced. Returns ``(row_key, feature, valid, version, put_id)``.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("row_key").agg(F.max(F.struct("version", "put_id", "value")).alias("best")) \
            .select("row_key", "best.version", "best.put_id", "best.value")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(latest(batch), f"{out}/folded", batch_id)
        folded = latest_snapshot(batch.sparkSession, f"{out}/folded", schema=STORE_STATE)
        merge_rows(folded, "row_key", f"{out}/store", batch_id, STORE_STATE, latest)

    run_to_end(puts.where(F.col("column_name") == FEATURE_COLUMN).select("row_key", "version", "put_id", "value"),
               sink, checkpoint)
    state = stored_rows(puts.sparkSession, f"{out}/store", STORE_STATE)
    parsed = parse_profile(F.col("value"))
    return state.select("row_key", parsed["feature"].alias("feature"),
                        parsed["reason"].isNull().alias("valid"), "version", "put_id")


# ---- gallery files to feature store -----------------------------------------

INDEX_STATE = ("row_key string, base_feature array<int>, base_valid boolean, photo_path string, "
    "photo_feature array<int>")


def maintain_gallery_index(files: DataFrame, store: DataFrame, out: str, checkpoint: str,
                           work: str) -> DataFrame:
    """Keep the feature store current while gallery files arrive.

    ``store`` is the starting store ``(row_key, feature, valid)``. Per stem the
    state remembers the greatest file path seen and that file's profile (NULL
    when it did not decode); a file with a smaller path changes nothing.
    Returns ``(row_key, feature, valid, from_photo)``.
    """
    spark = files.sparkSession
    if not has_rows_table(spark, f"{out}/state"):
        initial = store.select("row_key", F.col("feature").alias("base_feature"),
                               F.col("valid").alias("base_valid"),
                               F.lit(None).cast("string").alias("photo_path"),
                               F.lit(None).cast("array<int>").alias("photo_feature"))
        replace_rows(initial, "row_key", f"{out}/state", -1, INDEX_STATE)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = buckets_of(gallery.accepted_files(batch), "row_key")
        prev = stored_rows(spark, f"{out}/state", INDEX_STATE, batch_id, touched)
        # what is new is settled by paths alone, so that contents are moved once
        newer = gallery.winning_paths(batch).join(prev.select("row_key", "photo_path"), "row_key", "left") \
            .where(F.col("photo_path").isNull() | (F.col("path") > F.col("photo_path")))
        attempt = _attempt(work, batch_id)
        profiled = gallery.decode_files(gallery.files_at(newer, batch).select("row_key", "path", "content"), attempt,
                                        pixels.profiles)
        write_snapshot(profiled.where(~F.col("ok")).select("path"), f"{out}/rejected", batch_id)
        updates = profiled.select("row_key", F.col("path").alias("photo_path"),
                                  F.col("profile").alias("photo_feature"))
        # the stored rows of other photos stay where they are
        base = prev.join(updates.select("row_key"), "row_key", "left_semi").select("row_key", "base_feature", "base_valid")
        changed = write_table(updates.join(base, "row_key", "left")
                              .select("row_key", "base_feature", "base_valid", "photo_path", "photo_feature"),
                              f"{attempt}/changed")
        replace_rows(changed, "row_key", f"{out}/state", batch_id, INDEX_STATE)

    run_to_end(files.select("path", "name", "content"), sink, checkpoint)
    state = stored_rows(spark, f"{out}/state", INDEX_STATE)
    has_photo = F.col("photo_feature").isNotNull()
    return state.where(has_photo | F.col("base_valid").isNotNull()).select(
        "row_key",
        F.when(has_photo, F.col("photo_feature")).otherwise(F.col("base_feature")).alias("feature"),
        F.when(has_photo, F.lit(True)).otherwise(F.col("base_valid")).alias("valid"),
        has_photo.alias("from_photo"),
    )


# ---- daily bars to scores -----------------------------------------------------

BARS_STATE = ("symbol string, date date, fetched_at timestamp, open double, high double, low double, "
    "close double, adj_close double")
STATS_STATE = ("symbol string, bullish_days bigint, volatility double, failed boolean")


def maintain_stock_scores(bars: DataFrame, watchlist: DataFrame, out: str, checkpoint: str
                          ) -> DataFrame:
    """Keep every watched symbol's score current while bars stream in.

    Each batch folds its bars into the latest-fetch bars of their symbols (a later fetch
    replaces an earlier one whenever it arrives; an older or repeated one
    changes nothing), recomputes the statistics of the symbols it touched from
    their whole series, and rewrites the scores of all symbols.
    """
    spark = bars.sparkSession
    if latest_snapshot(spark, f"{out}/universe") is None:  # a restarted job keeps its universe
        write_snapshot(stocks.universe(watchlist), f"{out}/universe", 0)
    symbols = latest_snapshot(spark, f"{out}/universe")
    if latest_snapshot(spark, f"{out}/stats") is None:
        initial = symbols.select("symbol", F.lit(0).cast("bigint").alias("bullish_days"),
                                 F.lit(stocks.FAILED_VOLATILITY).alias("volatility"),
                                 F.lit(True).alias("failed"))
        write_snapshot(initial, f"{out}/stats", -1)
    cleaned = bars.where(F.col("date") >= F.lit(stocks.START_DATE).cast("date")) \
        .join(symbols, "symbol", "left_semi") \
        .select("symbol", "date", "fetched_at",
                *[F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
                  for c in stocks.PRICE_COLUMNS])

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.select("symbol").distinct()
        prev = stored_rows(spark, f"{out}/bars", BARS_STATE, batch_id, buckets_of(batch, "symbol"))
        best = F.max(F.struct("fetched_at", *stocks.PRICE_COLUMNS)).alias("b")
        merged = prev.join(touched, "symbol", "left_semi").unionByName(batch).groupBy("symbol", "date").agg(best) \
            .select("symbol", "date", "b.fetched_at", *[f"b.{c}" for c in stocks.PRICE_COLUMNS])
        write_snapshot(merged, f"{out}/touched_bars", batch_id)
        merged = latest_snapshot(spark, f"{out}/touched_bars", schema=BARS_STATE)
        replace_rows(merged, "symbol", f"{out}/bars", batch_id, BARS_STATE)
        series = stocks.crossover_signal(stocks.moving_averages(stocks.adjust_ohlc(merged)))
        fresh = stocks.symbol_statistics(series, touched)
        stats_prev = latest_snapshot(spark, f"{out}/stats", before=batch_id, schema=STATS_STATE)
        stats = stats_prev.join(touched, "symbol", "left_anti").unionByName(fresh)
        write_snapshot(stats, f"{out}/stats", batch_id)
        scored = stocks.scores(latest_snapshot(spark, f"{out}/stats", schema=STATS_STATE))
        write_snapshot(scored, f"{out}/scores", batch_id)

    run_to_end(cleaned, sink, checkpoint)
    stats = latest_snapshot(spark, f"{out}/stats", schema=STATS_STATE)
    return stocks.scores(stats)
