"""Image look-alike search jobs: ingest, profile, index and match.

Every job takes its input DataFrames and a ``work`` folder on shared storage;
what it must keep (stores, snapshots, reject lists) is written below ``work``
and read back, so downstream steps restart from written data, not lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.functions.names import IMAGE_NAME_PATTERN
from glimmer.functions.profiles import format_profile
from glimmer.operators import matching, pixels, store
from glimmer.sources.blobs import read_files, short_batches, walk_files
from glimmer.sources.images import decode_content
from glimmer.workspace import write_bucketed, write_table


# ---- gallery files ---------------------------------------------------------

def accepted_files(files: DataFrame, pattern: str = IMAGE_NAME_PATTERN) -> DataFrame:
    """Gallery files whose name is accepted, with ``row_key`` (text before the
    dot) and ``ext``."""
    return files.where(F.col("name").rlike(pattern)) \
        .withColumn("row_key", F.substring_index("name", ".", 1)) \
        .withColumn("ext", F.substring_index("name", ".", -1))


def winning_paths(files: DataFrame, pattern: str = IMAGE_NAME_PATTERN) -> DataFrame:
    """``(row_key, path)``: the greatest path wins a name collision.

    Paths are aggregated before the shuffle, so a camera-default name shared by many
    folders costs one path per map task.
    """
    return accepted_files(files, pattern).groupBy("row_key").agg(F.max("path").alias("path"))


def files_at(paths: DataFrame, files: DataFrame, pattern: str = IMAGE_NAME_PATTERN) -> DataFrame:
    """The accepted file at each ``path`` of ``paths``; contents are moved for this only."""
    return accepted_files(files, pattern).join(paths.select("path"), "path").dropDuplicates(["path"]) \
        .select("row_key", "path", "ext", "content")


def winning_files(files: DataFrame, pattern: str = IMAGE_NAME_PATTERN) -> DataFrame:
    """One file per ``row_key``, picked as in :func:`winning_paths`."""
    return files_at(winning_paths(files, pattern), files, pattern)


def ingest_gallery(files: DataFrame, work: str, pattern: str = IMAGE_NAME_PATTERN
                   ) -> DataFrame:
    """Load gallery files into a blob store keyed by ``(row_key, ext)``.

    Writes ``work/blobs`` (the store, in sorted buckets of its key), ``work/rejected_names``
    and ``work/collisions`` (losing paths), and returns the store.
    """
    rejected = files.where(~F.coalesce(F.col("name").rlike(pattern), F.lit(False))) \
        .select("path", "name")
    write_table(rejected, f"{work}/rejected_names")
    winners = winning_files(files, pattern)
    acc = accepted_files(files, pattern).select("row_key", "path")
    chosen = acc.groupBy("row_key").agg(F.max("path").alias("winner"))
    losers = acc.join(chosen, "row_key") \
        .where(F.col("path") != F.col("winner"))
    write_table(losers, f"{work}/collisions")
    return write_bucketed(winners.select("row_key", "ext", "path", "content"), f"{work}/blobs", "row_key")


# ---- decoding and profiles ------------------------------------------------

def decode_files(files: DataFrame, work: str, operation: Callable | None = None,
                 key: str = "path") -> DataFrame:
    """Decode a binary table's ``content``, named by ``key``; one row per input row.

    Returns the other columns, ``ok``, ``channels`` and what ``operation`` (see
    :func:`glimmer.sources.images.decode_content`) makes of each image. Each call
    stages its bytes in a folder of its own below ``work`` and writes the results
    once, so that later steps read them instead of decoding again.
    """
    stage = f"{work}/staged/{uuid.uuid4().hex[:12]}"
    with short_batches(files.sparkSession):
        return write_table(decode_content(files, key, "content", f"{stage}/blobs", operation),
                           f"{stage}/decoded")


def row_profiles(files: DataFrame, work: str, resize: bool = True,
                 pattern: str = IMAGE_NAME_PATTERN) -> DataFrame:
    """``(path, row_key, profile)`` of every accepted gallery file that decodes."""
    accepted = accepted_files(files, pattern).select("path", "row_key", "content")
    return decode_files(accepted, work, partial(pixels.profiles, resize_first=resize)) \
        .where(F.col("profile").isNotNull()).select("path", "row_key", "profile")


def image_table(files: DataFrame, work: str, pattern: str = IMAGE_NAME_PATTERN) -> DataFrame:
    """``(row_key, column_name, value)``: each gallery photo's file and profile as cells of one row.

    The file lies in ``data:<extension>``, its printed profile in ``data:feature``; a
    photo that doesn't decode has no profile and is reported in ``work/undecodable``.
    Which file stands for a key is decided as in :func:`ingest_gallery`. The cells are
    written to ``work/cells``, sorted by key.
    """
    blobs = ingest_gallery(files, work, pattern).withColumn("content", F.coalesce("content", F.lit(b"")))
    profiled = decode_files(blobs.select("path", "row_key", "content"), work, partial(pixels.profiles, resize_first=True))
    write_table(profiled.where(~F.col("ok")).select("path", "row_key"), f"{work}/undecodable")
    features = profiled.where(F.col("profile").isNotNull()).select(
        "row_key", F.lit("data:feature").alias("column_name"), F.encode(format_profile(F.col("profile")), "UTF-8").alias("value"))
    cells = blobs.select("row_key", F.concat(F.lit("data:"), "ext").alias("column_name"), F.col("content").alias("value"))
    return write_table(cells.union(features).repartition("row_key"), f"{work}/cells", sort_by=["row_key", "column_name"])


def probe_profiles(uploads: DataFrame, work: str) -> DataFrame:
    """``(upload_id, profile)`` of each distinct upload that decodes.

    Uploads that fail to decode are written to ``work/undecodable_uploads``.
    """
    distinct = uploads.dropDuplicates(["upload_id"]).select("upload_id", "content")
    profiled = decode_files(distinct, work, pixels.profiles, key="upload_id")
    write_table(profiled.where(~F.col("ok")).select("upload_id"), f"{work}/undecodable_uploads")
    return profiled.where("ok").select("upload_id", "profile")


# ---- the feature store ----------------------------------------------------

def compact_store(puts: DataFrame, work: str) -> DataFrame:
    """Fold the put log into the current store and write it as a new snapshot."""
    current = store.compact_features(puts).repartition("row_key")
    return write_table(current, f"{work}/feature_store", sort_by=["row_key"])


def build_feature_index(files: DataFrame, puts: DataFrame, work: str,
                        pattern: str = IMAGE_NAME_PATTERN) -> DataFrame:
    """Profile the gallery and upsert the profiles into the feature store.

    Per ``row_key`` the file with the greatest path wins even when it does not
    decode; then the stem keeps its stored state. Output rows:
    ``(row_key, feature, valid, from_photo)``; written to ``work/index`` as a
    new snapshot (the store being read is never overwritten).
    """
    winners = winning_files(files, pattern).select("row_key", "path", "content")
    profiled = decode_files(winners, work, pixels.profiles)
    write_table(profiled.where(~F.col("ok")).select("path"), f"{work}/undecodable_files")
    updates = profiled.where("ok").select("row_key", F.col("profile").alias("feature"),
                                          F.lit(True).alias("valid"), F.lit(True).alias("from_photo"))
    stored = compact_store(puts, work).select("row_key", "feature", "valid",
                                              F.lit(False).alias("from_photo"))
    index = store.upsert_features(stored, updates).repartition("row_key")
    return write_table(index, f"{work}/index", sort_by=["row_key"])


def refresh_stale(files: DataFrame, stored: DataFrame, work: str,
                  pattern: str = IMAGE_NAME_PATTERN) -> DataFrame:
    """Profile only the photos whose stored profile is missing, invalid or older than the file.

    Returns ``(row_key, reason, feature, version)`` per due photo; ``feature`` is NULL
    where the file does not decode, and the stored profile then stays. The refreshed
    store ``(row_key, feature, valid, version)`` is written to ``work/refreshed_store``.
    """
    newest = F.max(F.struct("path", F.unix_millis("modified").alias("modified"))).alias("file")
    photos = accepted_files(files, pattern).groupBy("row_key").agg(newest).select("row_key", "file.*")
    reason = F.when(F.col("version").isNull(), "missing").when(~F.col("valid"), "invalid") \
        .when(F.col("modified") > F.col("version"), "stale")
    due = photos.join(stored.select("row_key", "valid", "version"), "row_key", "left").select(
        "path", "row_key", reason.alias("reason"),
        F.greatest(F.col("modified"), F.col("version") + 1).alias("version")).where("reason is not null")
    contents = files.select("path", "content").join(due, "path").dropDuplicates(["path"])
    done = decode_files(contents, work, pixels.profiles) \
        .select("row_key", "reason", F.col("profile").alias("feature"), "version")
    fresh = done.where("feature is not null").select("row_key", "feature", F.lit(True).alias("valid"), "version")
    refreshed = store.upsert_features(stored.select(*fresh.columns), fresh).repartition("row_key")
    write_table(refreshed, f"{work}/refreshed_store", sort_by=["row_key"])
    return done


# ---- matching -------------------------------------------------------------

def match_probes(probes: DataFrame, gallery: DataFrame, work: str, k: int = 1,
                 kind: str = matching.FLOORED, approximate: bool = False) -> DataFrame:
    """``(upload_id, rank, row_key, metric)``: the ``k`` nearest valid gallery
    rows of every probe profile, written to ``work/nearest``."""
    valid = gallery.where(F.col("valid")).select("row_key", "feature")
    return matching.nearest(probes, valid, probe_key="upload_id", gallery_key="row_key",
                            work=work, k=k, kind=kind, approximate=approximate)


def search_altered(files: DataFrame, work: str, pattern: str = IMAGE_NAME_PATTERN) -> DataFrame:
    """``(row_key, change, nearest, distance, found)``: the search asked for altered copies of its own photos.

    Each gallery photo that decodes is changed in the ways of
    :func:`glimmer.operators.pixels.altered_copies`, and each copy is looked up among all
    photos. ``found`` says whether the original came back. The share found for each change
    is written to ``work/found_shares``.
    """
    photos = decode_files(winning_files(files, pattern).select("row_key", "path", "content"), work,
                          pixels.altered_profiles).where("ok")
    # names of changes hold no slash, so the key can be taken apart again
    copies = photos.select("row_key", F.explode("altered").alias("change", "profile")) \
        .select(F.concat_ws("/", "change", "row_key").alias("copy"), "profile")
    best = matching.nearest(copies, photos.select("row_key", "profile"), probe_key="copy", gallery_key="row_key",
                            gallery_feature="profile", work=work)
    change = F.substring_index("copy", "/", 1)
    original = F.substr("copy", F.length(change) + 2)
    result = write_table(best.select(original.alias("row_key"), change.alias("change"), F.col("row_key").alias("nearest"),
                                     F.col("metric").alias("distance"), (original == F.col("row_key")).alias("found")),
                         f"{work}/searched")
    shares = result.groupBy("change").agg(F.count("*").alias("photos"), F.avg(F.col("found").cast("int")).alias("share"))
    write_table(shares, f"{work}/found_shares")
    return result


def match_folders(spark: SparkSession, gallery_folder: str, probe_folder: str, work: str,
                  pattern: str = IMAGE_NAME_PATTERN) -> DataFrame:
    """``(probe, photo, distance)``: the nearest gallery photo of every photo in a probe folder.

    Photos are files at any depth with an accepted name, named by their path below the
    folder. Profiles are kept in ``work/gallery/profiles`` and ``work/probes/profiles``,
    files that do not decode in ``undecodable`` beside them.
    """
    def profiled(folder: str, part: str) -> DataFrame:
        done = decode_files(read_files(walk_files(spark, folder, f"{work}/{part}", pattern), folder),
                            f"{work}/{part}", pixels.profiles)
        write_table(done.where(~F.col("ok")).select("path"), f"{work}/{part}/undecodable")
        return write_table(done.where("ok").select("path", "profile"), f"{work}/{part}/profiles")

    photos = profiled(gallery_folder, "gallery").withColumnRenamed("path", "photo")
    probes = profiled(probe_folder, "probes").withColumnRenamed("path", "probe")
    best = matching.nearest(probes, photos, probe_key="probe", gallery_key="photo", gallery_feature="profile",
                            work=work)
    return best.select("probe", "photo", F.col("metric").alias("distance"))
