"""Decoded images, read with Spark's built-in ``image`` data source.

:func:`decode_content` decodes bytes that arrive as a table column (uploads, stored
blobs, files of a folder tree): they are written to a staging folder under
deterministic names, then read back with the ``image`` source.

A pixel operation can run in the task that decodes an image, so that only its result
travels on. ``channels`` is the channel count stored in the file, which tells
gray-with-alpha (2) apart from Spark's decoded samples (``n_channels``, ``data``:
1 = gray, 3 = B-G-R, 4 = B-G-R-A). Rows that do not decode have ``ok`` false and NULL
image fields.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.sources.blobs import write_files

PNG_SIGNATURE = bytes.fromhex("89504e470d0a1a0a")
PNG_END = b"IEND"
# Channels stored per PNG colour type: gray, RGB, gray + alpha, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


def _image_source(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.format("image")
            .option("dropInvalid", "false")
            .option("recursiveFileLookup", "true")
            .load(root))


def _operated(images: DataFrame, keep: list[str], operation: Callable | None) -> DataFrame:
    """``keep``, ``decoded_channels`` and what ``operation`` makes of each decoded image."""
    decoded = images.where("image.height > 0").select(
        *keep, F.col("image.nChannels").alias("decoded_channels"), "image.height", "image.width",
        F.col("image.nChannels").alias("n_channels"), "image.data")
    return operation(decoded, [*keep, "decoded_channels"]) if operation else decoded


def png_stored_channels(content: Column) -> Column:
    """Channels stored in a PNG header (NULL for other content or palettes)."""
    is_png = F.substring(content, 1, 8) == F.lit(PNG_SIGNATURE)
    colour_type = F.conv(F.hex(F.substring(content, 26, 1)), 16, 10).cast("int")
    mapped = F.create_map(*[x for kv in PNG_CHANNELS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.when(is_png, F.element_at(mapped, colour_type))


def png_complete(content: Column) -> Column:
    """False for PNG bytes that stop before the end chunk; True otherwise."""
    is_png = F.substring(content, 1, 8) == F.lit(PNG_SIGNATURE)
    tail = F.substring(content, F.length(content) - 7, 4)
    return ~is_png | (tail == F.lit(PNG_END))


def stage_file_name(key: Column) -> Column:
    """Deterministic staging name of a key: its SHA-1 in hex, in one of 256 subfolders."""
    digest = F.sha1(key.cast("string").cast("binary"))
    return F.concat(F.substring(digest, 1, 2), F.lit("/"), digest, F.lit(".img"))


def decode_content(files: DataFrame, key: str, content: str, stage_folder: str,
                   operation: Callable | None = None) -> DataFrame:
    """Decode a binary column; one output row per input row.

    The bytes are written to ``stage_folder`` (one file per key; a retry rewrites
    the same file) and decoded by Spark's ``image`` source. ``operation(images,
    keep)``, one of :mod:`glimmer.operators.pixels`, runs on each image in the same
    task, and its result is joined to the input's other columns by file name.
    Without it the decoded samples are returned. Empty files decode to nothing and
    show up with ``ok`` false.
    """
    spark = files.sparkSession
    others = [c for c in files.columns if c != content]
    staged = files.select(
        content, stage_file_name(F.col(key)).alias("file_name"), F.struct(*others).alias("source"),
        png_stored_channels(F.col(content)).alias("stored_channels"),
        png_complete(F.col(content)).alias("complete"))
    write_files(staged, stage_folder, "file_name", content, ("source", "stored_channels", "complete")) \
        .write.mode("errorifexists").parquet(stage_folder + "_manifest")
    manifest = spark.read.parquet(stage_folder + "_manifest")

    images = _image_source(spark, stage_folder) \
        .withColumn("file_name", F.regexp_extract("image.origin", r"([^/]*/[^/]*)$", 1))
    results = _operated(images, ["file_name"], operation)
    found = [c for c in results.columns if c not in ("file_name", "decoded_channels")]
    ok = F.col("decoded_channels").isNotNull() & F.coalesce("complete", F.lit(False))
    return manifest.join(results, "file_name", "left").select(
        "source.*", ok.alias("ok"),
        F.when(ok, F.coalesce("stored_channels", "decoded_channels")).alias("channels"),
        *[F.when(ok, F.col(c)).alias(c) for c in found])
