"""Face boxes: pick one per image, cut crops, draw outlines, export files.

Boxes are rows ``(path, face_no, x, y, w, h)``, zero or more per image,
covering columns ``x..x+w-1`` and rows ``y..y+h-1``. Box tables are small per
image, so they are grouped by path with partial aggregation and joined to the
images; pixels stay where they were decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.functions.names import base_name, parent_name, safe_file_name
from glimmer.operators import pixels

BOX_COLUMNS = ("x", "y", "w", "h")


def select_face(faces: DataFrame) -> DataFrame:
    """One box per image: the last in ``(y, x, w, h)`` order, as a loop that
    overwrites its result leaves it."""
    last = F.max(F.struct("y", "x", "w", "h", "face_no")).alias("last")
    return faces.groupBy("path").agg(last) \
        .select("path", "last.face_no", "last.x", "last.y", "last.w", "last.h")


def crop_faces(images: DataFrame, selected: DataFrame, side: int | None = pixels.CROP_SIDE
               ) -> DataFrame:
    """``(path, face_no, crop)``: each image's selected box resized to
    ``side`` x ``side`` B-G-R bytes; images without a box are used whole."""
    joined = images.join(selected, "path", "left")
    return pixels.crops(joined, ["path", "face_no"], side=side)


def annotate_faces(images: DataFrame, faces: DataFrame) -> DataFrame:
    """``(path, height, width, image)``: every box drawn as a green two-pixel
    outline inside its edge; images without boxes are returned unchanged."""
    boxes = faces.groupBy("path").agg(F.collect_list(F.struct(*BOX_COLUMNS)).alias("boxes"))
    joined = images.join(boxes, "path", "left")
    return pixels.outlines(joined, ["path"])


def crop_file_name(face_no, path) -> F.Column:
    """``<face_no or 'whole'>_<SHA-256 of the path>.png``: short and distinct for every path."""
    prefix = F.coalesce(face_no.cast("string"), F.lit("whole"))
    return F.concat(prefix, F.lit("_"), F.sha2(path, 256), F.lit(".png"))


def annotated_file_name(path) -> F.Column:
    """``<folder>_<base name>_<digest of the path>.png``: the first 80 characters of both names, unsafe
    ones as ``_``, to read; the digest to keep files apart."""
    def readable(name):
        return F.substring(safe_file_name(name), 1, 80)
    return F.concat_ws("_", readable(parent_name(path)), readable(base_name(path)),
                       F.concat(F.substring(F.sha2(path, 256), 1, 32), F.lit(".png")))
