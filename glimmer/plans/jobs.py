"""Named jobs over a folder of Parquet tables (one ``<table>.parquet`` each).

Each job takes ``(spark, tables)`` where ``tables`` is the folder holding the
input tables, reads what it needs, writes what it must keep into a fresh run
folder under the session's shared work folder, and returns its result as a
DataFrame with the documented columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.functions import profiles as prof
from glimmer.functions.text import from_hex, to_hex
from glimmer.operators import lookalikes, matching, pixels, store
from glimmer.plans import classification, gallery, screening, text_tables
from glimmer.sources.blobs import export_files
from glimmer.streaming import jobs as streams
from glimmer.streaming.snapshots import stream_table
from glimmer.workspace import fresh_folder, table_once, write_table


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Scan one input table of the folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


# ---- feature store ----------------------------------------------------------

def compact_feature_store(spark: SparkSession, tables: str) -> DataFrame:
    """Current profile of every image stem from the put log (last write wins)."""
    work = fresh_folder(spark, "compact_feature_store")
    return gallery.compact_store(table(spark, tables, "feature_puts"), work) \
        .select("row_key", "feature", "valid", "version", "put_id")


def quarantine_bad_features(spark: SparkSession, tables: str) -> DataFrame:
    """Profile writes that do not parse, with the reason, kept in a quarantine table."""
    work = fresh_folder(spark, "quarantine_bad_features")
    bad = store.invalid_feature_puts(table(spark, tables, "feature_puts"))
    return write_table(bad, f"{work}/quarantine")


def upsert_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the put log to the one-version cell store of families data and feature."""
    work = fresh_folder(spark, "upsert_cells")
    cells, rejected = store.upsert_cells(table(spark, tables, "feature_puts"))
    write_table(rejected, f"{work}/undeclared_family_puts")
    return write_table(cells.repartition("row_key"), f"{work}/cells",
                       sort_by=["row_key", "family", "qualifier"])


def profile_variance(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid stored profile's own variance, floored and exact."""
    work = fresh_folder(spark, "profile_variance")
    current = gallery.compact_store(table(spark, tables, "feature_puts"), work)
    return current.where("valid").select(
        "row_key",
        prof.floored_variance(F.col("feature")).alias("variance"),
        prof.exact_variance(F.col("feature")).alias("exact_variance"),
    )


# ---- look-alike matching ----------------------------------------------------

def _probes_and_gallery(spark: SparkSession, tables: str, work: str):
    probes = gallery.probe_profiles(table(spark, tables, "uploads"), work)
    current = gallery.compact_store(table(spark, tables, "feature_puts"), work)
    return probes, current


def match_probe_photos(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest valid gallery profile of every decodable upload (floored distance)."""
    work = fresh_folder(spark, "match_probe_photos")
    probes, current = _probes_and_gallery(spark, tables, work)
    best = gallery.match_probes(probes, current, work)
    return write_table(best.select("upload_id", "row_key", F.col("metric").alias("distance")),
                       f"{work}/matches")


def match_probe_photos_top5(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest gallery profiles of every decodable upload, ranked."""
    work = fresh_folder(spark, "match_probe_photos_top5")
    probes, current = _probes_and_gallery(spark, tables, work)
    best = gallery.match_probes(probes, current, work, k=5)
    return best.select("upload_id", "rank", "row_key", F.col("metric").alias("distance"))


def match_probe_photos_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest gallery profile under the exact population variance of the difference."""
    work = fresh_folder(spark, "match_probe_photos_exact")
    probes, current = _probes_and_gallery(spark, tables, work)
    best = gallery.match_probes(probes, current, work, kind=matching.EXACT)
    return best.select("upload_id", "row_key",
                       (F.col("metric").cast("double") / F.lit(900.0)).alias("distance"))


def approx_best_match(spark: SparkSession, tables: str) -> DataFrame:
    """Near-best gallery match per upload from a search with a narrower bound."""
    work = fresh_folder(spark, "approx_best_match")
    probes, current = _probes_and_gallery(spark, tables, work)
    best = gallery.match_probes(probes, current, work, approximate=True)
    return best.select("upload_id", "row_key", F.col("metric").alias("distance"))


def score_gallery(spark: SparkSession, tables: str) -> DataFrame:
    """Both distances from every decodable upload to every valid gallery profile."""
    work = fresh_folder(spark, "score_gallery")
    probes, current = _probes_and_gallery(spark, tables, work)
    valid = current.where("valid").select("row_key", "feature")
    return matching.score_all_pairs(probes, valid, "upload_id", "row_key", work)


def gallery_self_match(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest other valid gallery profile of every valid gallery profile."""
    work = fresh_folder(spark, "gallery_self_match")
    current = gallery.compact_store(table(spark, tables, "feature_puts"), work)
    valid = current.where("valid").select("row_key", "feature")
    best = matching.nearest(valid, valid, probe_key="row_key", gallery_key="row_key",
                            probe_feature="feature", work=work, exclude_self=True)
    return best.select("row_key", F.col("nearest_row_key").alias("nearest"),
                       F.col("metric").alias("distance"))


def group_lookalike_photos(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of gallery photos that the look-alike search can't tell apart, to clear duplicates."""
    work = fresh_folder(spark, "group_lookalike_photos")
    current = gallery.compact_store(table(spark, tables, "feature_puts"), work)
    groups = lookalikes.group_lookalikes(current.where("valid").select("row_key", "feature"), work)
    return write_table(groups, f"{work}/groups")


def check_search_on_altered_photos(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the search finds each gallery photo from a brighter, mirrored, turned or cropped copy."""
    work = fresh_folder(spark, "check_search_on_altered_photos")
    return gallery.search_altered(table(spark, tables, "photo_files"), work)


def match_after_reindex(spark: SparkSession, tables: str) -> DataFrame:
    """Index the gallery photos, then match every upload against the new store."""
    work = fresh_folder(spark, "match_after_reindex")
    index = gallery.build_feature_index(table(spark, tables, "photo_files"),
                                        table(spark, tables, "feature_puts"), work)
    probes = gallery.probe_profiles(table(spark, tables, "uploads"), work)
    best = gallery.match_probes(probes, index, work)
    return best.select("upload_id", "row_key", F.col("metric").alias("distance"))


# ---- images -------------------------------------------------------------------

def decode_images(spark: SparkSession, tables: str) -> DataFrame:
    """Decode every gallery file; undecodable files are listed with their paths."""
    work = fresh_folder(spark, "decode_images")
    summed = _photos(spark, tables, work, pixels.sample_sums)
    write_table(summed.where(~F.col("ok")).select("path"), f"{work}/undecodable")
    return summed.select("path", "ok", "height", "width", "channels", "bgr_sum")


def _photos(spark: SparkSession, tables: str, work: str, operation: Callable) -> DataFrame:
    """``operation`` on every gallery file's image."""
    return gallery.decode_files(table(spark, tables, "photo_files").select("path", "content"), work, operation)


def grayscale_images(spark: SparkSession, tables: str) -> DataFrame:
    """Every decodable gallery image as 8-bit gray."""
    work = fresh_folder(spark, "grayscale_images")
    return _photos(spark, tables, work, pixels.grayscale).where("ok").select("path", "height", "width", "gray")


def resize_images(spark: SparkSession, tables: str) -> DataFrame:
    """Every decodable gallery image resized to 30 x 30 (bicubic)."""
    work = fresh_folder(spark, "resize_images")
    return _photos(spark, tables, work, pixels.resize).where("ok").select("path", "bgr")


def row_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """30-value row-brightness profile of every accepted, decodable gallery file."""
    work = fresh_folder(spark, "row_profiles")
    return gallery.row_profiles(table(spark, tables, "photo_files"), work)


def row_profiles_full_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Profile variant without resizing: the top 30 full-width rows."""
    work = fresh_folder(spark, "row_profiles_full_rows")
    return gallery.row_profiles(table(spark, tables, "photo_files"), work, resize=False)


# ---- blob store -------------------------------------------------------------

def ingest_gallery_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load gallery files into the blob store, one current file per name."""
    work = fresh_folder(spark, "ingest_gallery_files")
    return gallery.ingest_gallery(table(spark, tables, "photo_files"), work)


def export_gallery_blobs(spark: SparkSession, tables: str) -> DataFrame:
    """Write every stored blob back out as ``<row_key>.<ext>``."""
    work = fresh_folder(spark, "export_gallery_blobs")
    blobs = gallery.ingest_gallery(table(spark, tables, "photo_files"), work)
    named = blobs.select(F.concat_ws(".", "row_key", "ext").alias("file_name"), "content")
    return export_files(named, f"{work}/files", "file_name", "content", f"{work}/manifest")


def build_feature_index(spark: SparkSession, tables: str) -> DataFrame:
    """Profile every gallery photo and upsert the profiles into the feature store."""
    work = fresh_folder(spark, "build_feature_index")
    return gallery.build_feature_index(table(spark, tables, "photo_files"),
                                       table(spark, tables, "feature_puts"), work)


def build_image_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every gallery photo's bytes and profile, side by side under one row key."""
    return gallery.image_table(table(spark, tables, "photo_files"), fresh_folder(spark, "build_image_table"))


def refresh_stale_features(spark: SparkSession, tables: str) -> DataFrame:
    """Re-profile only the gallery photos whose stored profile is missing, invalid or old."""
    work = fresh_folder(spark, "refresh_stale_features")
    stored = gallery.compact_store(table(spark, tables, "feature_puts"), work)
    return gallery.refresh_stale(table(spark, tables, "photo_files"), stored, work)


def lookup_features(spark: SparkSession, tables: str) -> DataFrame:
    """Stored profile of every accepted gallery file name; misses are reported."""
    work = fresh_folder(spark, "lookup_features")
    current = gallery.compact_store(table(spark, tables, "feature_puts"), work)
    return store.lookup_features(table(spark, tables, "photo_files").select("name"), current)


def lookup_images(spark: SparkSession, tables: str) -> DataFrame:
    """Stored image bytes of every stem with feature writes; misses are reported."""
    work = fresh_folder(spark, "lookup_images")
    blobs = gallery.ingest_gallery(table(spark, tables, "photo_files"), work)
    stems = table(spark, tables, "feature_puts").select("row_key")
    return store.lookup_images(stems, blobs)


def hex_payload(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct upload's bytes as lower-case hex, with the round trip checked."""
    uploads = table(spark, tables, "uploads").dropDuplicates(["upload_id"])
    hexed = uploads.select("upload_id", "content", to_hex(F.col("content")).alias("hex"))
    return hexed.select(
        "upload_id", "hex", F.length("content").cast("bigint").alias("length"),
        F.coalesce(from_hex(F.col("hex")) == F.col("content"), F.lit(False)).alias("round_trip_ok"))


def pack_wide_table(spark: SparkSession, tables: str) -> DataFrame:
    """Gallery names and profiles in numbered wide rows, 1,000 slots per row."""
    from glimmer.operators.wide import pack_wide_rows

    work = fresh_folder(spark, "pack_wide_table")
    files = table(spark, tables, "photo_files")
    profiled = gallery.decode_files(gallery.winning_files(files), work, pixels.profiles).where("ok") \
        .select(F.concat_ws(".", "row_key", "ext").alias("name"), "profile")
    cells = pack_wide_rows(profiled, work)
    return write_table(cells, f"{work}/cells")


# ---- stock screening --------------------------------------------------------

def _screening_inputs(spark: SparkSession, tables: str):
    return (table(spark, tables, "watchlist"), table(spark, tables, "daily_bars"),
            table(spark, tables, "company_pages"))


def download_enrich_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched daily series of the watch list (adjusted, averaged, described)."""
    work = fresh_folder(spark, "download_enrich_prices")
    return screening.enrich(*_screening_inputs(spark, tables), work)


def company_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Latest stored profile page of each watched company and its description."""
    watchlist, _, pages = _screening_inputs(spark, tables)
    return screening.descriptions(watchlist, pages)


def log_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Daily log return of every watched symbol's adjusted close."""
    watchlist, bars, _ = _screening_inputs(spark, tables)
    return screening.returns(watchlist, bars)


def stock_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score of every watched symbol from bullish days and relative stability."""
    work = fresh_folder(spark, "stock_scores")
    watchlist, bars, pages = _screening_inputs(spark, tables)
    enriched = screening.enrich(watchlist, bars, pages, work)
    return screening.score_symbols(enriched, watchlist, work)


def screen_recommend_stocks(spark: SparkSession, tables: str) -> DataFrame:
    """The five best-scoring watched symbols, read from the saved enriched series."""
    work = fresh_folder(spark, "screen_recommend_stocks")
    watchlist, bars, pages = _screening_inputs(spark, tables)
    screening.enrich(watchlist, bars, pages, work)
    return screening.recommend(f"{work}/enriched", watchlist, work)


def backtest_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """What each month's five recommendations gained in the next month."""
    watchlist, bars, _ = _screening_inputs(spark, tables)
    return screening.backtest(watchlist, bars, fresh_folder(spark, "backtest_recommendations"))


def backtest_crossover_signal(spark: SparkSession, tables: str) -> DataFrame:
    """What trading each watched symbol on its moving-average signal gains, beside holding it."""
    watchlist, bars, _ = _screening_inputs(spark, tables)
    return screening.backtest_signal(watchlist, bars, fresh_folder(spark, "backtest_crossover_signal"))


def find_stocks_moving_alike(spark: SparkSession, tables: str) -> DataFrame:
    """For every watched symbol, the five others whose daily returns move most like its own."""
    watchlist, bars, _ = _screening_inputs(spark, tables)
    return screening.moving_alike(watchlist, bars, fresh_folder(spark, "find_stocks_moving_alike"))


# ---- text tables ------------------------------------------------------------

def people_age_view(spark: SparkSession, tables: str) -> DataFrame:
    """Upper-cased names of people aged strictly between 28 and 30."""
    work = fresh_folder(spark, "people_age_view")
    return text_tables.people_in_age_range(table(spark, tables, "people_lines"), work)


def load_student_table(spark: SparkSession, tables: str) -> DataFrame:
    """Create the student table if absent, append the lines, return the table."""
    return text_tables.load_student_table(table(spark, tables, "student_lines"))


def list_warehouse_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Tables of the warehouse's default database, with the student table loaded if it was absent."""
    if not text_tables.has_student_table(spark):
        load_student_table(spark, tables)
    return text_tables.warehouse_tables(spark)


# ---- classification ---------------------------------------------------------

def train_evaluate_mlp(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy of a 4-5-4-3 perceptron on the labelled points."""
    work = fresh_folder(spark, "train_evaluate_mlp")
    summary, _ = classification.train_and_evaluate(table(spark, tables, "labeled_points"), work)
    return summary


def predict_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted class and true label of every held-out labelled point."""
    work = fresh_folder(spark, "predict_labels")
    _, predictions = classification.train_and_evaluate(table(spark, tables, "labeled_points"), work)
    return predictions


# ---- streams ------------------------------------------------------------------
# A job given the ``work`` folder of an earlier run resumes from its checkpoint.

def match_uploads_stream(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Match each upload as it arrives in the upload stream, once per upload."""
    work = work or fresh_folder(spark, "match_uploads_stream")
    current = table_once(spark, f"{work}/feature_store",
                         lambda: gallery.compact_store(table(spark, tables, "feature_puts"), work))
    uploads = stream_table(spark, tables, "uploads")
    return streams.match_upload_stream(uploads, current, f"{work}/out", f"{work}/checkpoint", work)


def stream_feature_store(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The current feature store, kept up to date while the put log streams in."""
    work = work or fresh_folder(spark, "stream_feature_store")
    puts = stream_table(spark, tables, "feature_puts")
    return streams.maintain_feature_store(puts, f"{work}/store", f"{work}/checkpoint")


def stream_gallery_index(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The feature store, kept current while gallery files land."""
    work = work or fresh_folder(spark, "stream_gallery_index")
    current = table_once(spark, f"{work}/feature_store",
                         lambda: gallery.compact_store(table(spark, tables, "feature_puts"), work))
    files = stream_table(spark, tables, "photo_files")
    return streams.maintain_gallery_index(files, current, f"{work}/index", f"{work}/checkpoint",
                                          work)


def stream_stock_scores(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Every watched symbol's score, kept current while daily bars stream in."""
    work = work or fresh_folder(spark, "stream_stock_scores")
    bars = stream_table(spark, tables, "daily_bars")
    return streams.maintain_stock_scores(bars, table(spark, tables, "watchlist"),
                                         f"{work}/scores", f"{work}/checkpoint")
