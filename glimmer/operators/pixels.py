"""Pixel work on decoded images, run on executors over Arrow batches.

Images travel as rows ``(key, height, width, n_channels, data)`` where ``data``
holds Spark's decoded samples (gray, B-G-R or B-G-R-A, row-major, 8-bit). Each
operator here is one ``mapInArrow`` stage; NumPy does the arithmetic for one
image at a time, in the task that decodes it.

Fixed numerics (so results are reproducible on every executor):

* gray = ``(1868 * B + 9617 * G + 4899 * R + 8192) >> 14``;
* resize = separable bicubic (Keys, a = -0.75) with half-pixel centres, edge
  pixels repeated and no anti-aliasing, in double precision, rounded half to
  even and clamped to 0..255; rows are filtered first, then columns;
* row profile = floored mean gray of each of 30 rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from glimmer.sources.blobs import portions
from glimmer.workspace import ship_package

# Fixed-point BT.601 luma weights (blue, green, red) with 14 fraction bits.
GRAY_WEIGHTS = (1868, 9617, 4899)
GRAY_SHIFT = 14
CUBIC_A = -0.75
PROFILE_SIDE = 30
CROP_SIDE = 128
OUTLINE_BGR = (0, 255, 0)
OUTLINE_WIDTH = 2


# ---- NumPy kernels ---------------------------------------------------------

def to_bgr(height: int, width: int, n_channels: int, data: bytes) -> np.ndarray:
    """Decoded samples as an ``(h, w, 3)`` uint8 B-G-R array: gray is repeated
    into all three channels and alpha is dropped."""
    arr = np.frombuffer(data, dtype=np.uint8)
    if n_channels == 1:
        gray = arr.reshape(height, width)
        return np.repeat(gray[:, :, None], 3, axis=2)
    arr = arr.reshape(height, width, n_channels)
    return np.ascontiguousarray(arr[:, :, :3])


def to_gray(bgr: np.ndarray) -> np.ndarray:
    """8-bit gray with the fixed-point weights."""
    b = bgr[:, :, 0].astype(np.int32)
    g = bgr[:, :, 1].astype(np.int32)
    r = bgr[:, :, 2].astype(np.int32)
    wb, wg, wr = GRAY_WEIGHTS
    return ((wb * b + wg * g + wr * r + (1 << (GRAY_SHIFT - 1))) >> GRAY_SHIFT).astype(np.uint8)


def _keys(x: np.ndarray, a: float = CUBIC_A) -> np.ndarray:
    x = np.abs(x)
    near = ((a + 2.0) * x - (a + 3.0)) * x * x + 1.0
    far = ((a * x - 5.0 * a) * x + 8.0 * a) * x - 4.0 * a
    return np.where(x <= 1.0, near, np.where(x < 2.0, far, 0.0))


@lru_cache(maxsize=256)
def cubic_taps(n_src: int, n_dst: int) -> tuple[np.ndarray, np.ndarray]:
    """The four source positions of each output along one axis, and their bicubic weights."""
    i = np.arange(n_dst, dtype=np.float64)
    s = (i + 0.5) * n_src / n_dst - 0.5
    x0 = np.floor(s)
    t = s - x0
    offsets = np.array([-1, 0, 1, 2])
    return np.clip(x0.astype(np.int64)[:, None] + offsets, 0, n_src - 1), _keys(t[:, None] - offsets)


def resize_bicubic(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Resize an ``(h, w, c)`` uint8 image, ignoring aspect ratio."""
    h, w = img.shape[:2]
    columns, across = cubic_taps(w, out_w)
    rows, down = cubic_taps(h, out_h)
    needed, of = np.unique(rows, return_inverse=True)  # other rows are never read
    along_rows = np.einsum("hxkc,xk->hxc", img[needed][:, columns].astype(np.float64), across)
    out = np.einsum("ykxc,yk->yxc", along_rows[of.reshape(rows.shape)], down)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def row_profile(gray: np.ndarray, rows: int = PROFILE_SIDE) -> np.ndarray:
    """Floored mean of each of the first ``rows`` rows."""
    top = gray[:rows].astype(np.int64)
    return (top.sum(axis=1) // gray.shape[1]).astype(np.int32)


def photo_profile(bgr: np.ndarray, resize: bool = True) -> np.ndarray | None:
    """The 30-value row-brightness profile of a B-G-R image.

    With ``resize`` the image is first resized to 30 x 30; without it the top 30
    full-width rows are used, and images shorter than 30 rows give None.
    """
    if resize:
        bgr = resize_bicubic(bgr, PROFILE_SIDE, PROFILE_SIDE)
    elif bgr.shape[0] < PROFILE_SIDE:
        return None
    return row_profile(to_gray(bgr))


def crop(bgr: np.ndarray, x: int | None, y: int | None, w: int | None, h: int | None) -> np.ndarray:
    """The box's pixels, or the whole image when there is no box."""
    if x is None:
        return bgr
    return bgr[y:y + h, x:x + w]


def altered_copies(bgr: np.ndarray) -> dict[str, np.ndarray]:
    """What often happens to a photo on its way: copies by the name of the change.

    ``brighter`` adds 40 to every sample, ``cropped`` cuts a tenth off each side.
    """
    h, w = bgr.shape[:2]
    return {"brighter": np.minimum(bgr.astype(np.int16) + 40, 255).astype(np.uint8),
            "mirrored": bgr[:, ::-1], "turned": bgr[::-1, ::-1],
            "cropped": bgr[h // 10:h - h // 10, w // 10:w - w // 10]}


def draw_outline(bgr: np.ndarray, boxes: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Colour the two-pixel band just inside each box's edge green."""
    out = bgr.copy()
    for x, y, w, h in boxes:
        band = np.zeros((h, w), dtype=bool)
        band[:OUTLINE_WIDTH, :] = True
        band[-OUTLINE_WIDTH:, :] = True
        band[:, :OUTLINE_WIDTH] = True
        band[:, -OUTLINE_WIDTH:] = True
        region = out[y:y + h, x:x + w]
        region[band[:region.shape[0], :region.shape[1]]] = OUTLINE_BGR
    return out


def encode_png(bgr: np.ndarray) -> bytes:
    """Lossless 8-bit RGB PNG of a B-G-R image (filter 0 on every row)."""
    h, w = bgr.shape[:2]
    rgb = bgr[:, :, ::-1]
    raw = np.concatenate([np.zeros((h, 1), dtype=np.uint8), rgb.reshape(h, w * 3)], axis=1)

    def chunk(tag: bytes, body: bytes) -> bytes:
        return (len(body).to_bytes(4, "big") + tag + body
                + (zlib.crc32(tag + body) & 0xFFFFFFFF).to_bytes(4, "big"))

    header = w.to_bytes(4, "big") + h.to_bytes(4, "big") + bytes([8, 2, 0, 0, 0])
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header)
            + chunk(b"IDAT", zlib.compress(raw.tobytes(), 6)) + chunk(b"IEND", b""))


# ---- Arrow stages ----------------------------------------------------------

def _columns(batch: pa.RecordBatch, *names: str) -> list[list]:
    return [batch.column(n).to_pylist() for n in names]


def _images(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray | None]]:
    """Yield (row index, B-G-R array or None) for each row of a batch."""
    hs, ws, cs, ds = _columns(batch, "height", "width", "n_channels", "data")
    for i, (h, w, c, d) in enumerate(zip(hs, ws, cs, ds)):
        if h is None or h <= 0 or d is None:
            yield i, None
        else:
            yield i, to_bgr(h, w, c, d)


def _passthrough(batch: pa.RecordBatch, keep: list[str]) -> dict[str, pa.Array]:
    return {n: batch.column(n) for n in keep}


def sample_sums(images: DataFrame, keep: list[str]) -> DataFrame:
    """Each image's size and ``bgr_sum``, the sum of its B-G-R samples."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sums = [None if img is None else int(img.sum(dtype=np.int64)) for _, img in _images(batch)]
            cols = _passthrough(batch, keep + ["height", "width"])
            cols["bgr_sum"] = pa.array(sums, pa.int64())
            yield pa.RecordBatch.from_pydict(cols)
    return images.select(*keep, "height", "width", "n_channels", "data").mapInArrow(
        run, _schema(images, keep) + ", height int, width int, bgr_sum bigint")


def grayscale(images: DataFrame, keep: list[str]) -> DataFrame:
    """Decoded images to ``gray`` (h x w bytes, row-major)."""
    def run(batches):
        for batch in portions(batches):
            out = [None if img is None else to_gray(img).tobytes() for _, img in _images(batch)]
            cols = _passthrough(batch, keep + ["height", "width"])
            cols["gray"] = pa.array(out, pa.binary())
            yield pa.RecordBatch.from_pydict(cols)
    return images.select(*keep, "height", "width", "n_channels", "data").mapInArrow(
        run, _schema(images, keep) + ", height int, width int, gray binary")


def resize(images: DataFrame, keep: list[str], side: int = PROFILE_SIDE) -> DataFrame:
    """Decoded images to ``bgr``, resized to ``side`` x ``side``."""
    def run(batches):
        for batch in portions(batches):
            out = [None if img is None else resize_bicubic(img, side, side).tobytes()
                   for _, img in _images(batch)]
            cols = _passthrough(batch, keep)
            cols["bgr"] = pa.array(out, pa.binary())
            yield pa.RecordBatch.from_pydict(cols)
    return images.select(*keep, "height", "width", "n_channels", "data").mapInArrow(
        run, _schema(images, keep) + ", bgr binary")


def profiles(images: DataFrame, keep: list[str], resize_first: bool = True) -> DataFrame:
    """Decoded images to ``profile array<int>`` (NULL when none can be made)."""
    def run(batches):
        for batch in portions(batches):
            out = []
            for _, img in _images(batch):
                prof = None if img is None else photo_profile(img, resize_first)
                out.append(None if prof is None else prof.tolist())
            cols = _passthrough(batch, keep)
            cols["profile"] = pa.array(out, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(cols)
    return images.select(*keep, "height", "width", "n_channels", "data").mapInArrow(
        run, _schema(images, keep) + ", profile array<int>")


def altered_profiles(images: DataFrame, keep: list[str]) -> DataFrame:
    """Decoded images to their ``profile`` and, by the name of the change, those of their ``altered`` copies."""
    def run(batches):
        for batch in portions(batches):
            own, altered = [], []
            for _, img in _images(batch):
                own.append(None if img is None else photo_profile(img).tolist())
                altered.append(None if img is None else
                               [(name, photo_profile(copy).tolist()) for name, copy in altered_copies(img).items()])
            cols = _passthrough(batch, keep)
            cols["profile"] = pa.array(own, pa.list_(pa.int32()))
            cols["altered"] = pa.array(altered, pa.map_(pa.string(), pa.list_(pa.int32())))
            yield pa.RecordBatch.from_pydict(cols)
    return images.select(*keep, "height", "width", "n_channels", "data").mapInArrow(
        run, _schema(images, keep) + ", profile array<int>, altered map<string,array<int>>")


def crops(images: DataFrame, keep: list[str], side: int | None = CROP_SIDE,
          profile: bool = False) -> DataFrame:
    """Cut each image's box (columns x, y, w, h; NULL for the whole image) and
    resize it to ``side`` x ``side`` (``None`` keeps the raw crop). With
    ``profile`` the crop's row profile is returned as well."""
    def run(batches):
        for batch in portions(batches):
            xs, ys, ws, hs = _columns(batch, "x", "y", "w", "h")
            out, profs = [], []
            for i, img in _images(batch):
                if img is None:
                    out.append(None)
                    profs.append(None)
                    continue
                cut = crop(img, xs[i], ys[i], ws[i], hs[i])
                if side is not None:
                    cut = resize_bicubic(cut, side, side)
                out.append(cut.tobytes())
                if profile:
                    prof = photo_profile(cut)
                    profs.append(prof.tolist())
            cols = _passthrough(batch, keep)
            cols["crop"] = pa.array(out, pa.binary())
            if profile:
                cols["profile"] = pa.array(profs, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(cols)
    schema = _schema(images, keep) + ", crop binary" + (", profile array<int>" if profile else "")
    return images.select(*keep, "height", "width", "n_channels", "data", "x", "y", "w", "h") \
        .mapInArrow(run, schema)


def outlines(images: DataFrame, keep: list[str]) -> DataFrame:
    """Draw every box in ``boxes array<struct<x, y, w, h>>`` onto its image."""
    def run(batches):
        for batch in portions(batches):
            (boxes,) = _columns(batch, "boxes")
            out = []
            for i, img in _images(batch):
                if img is None:
                    out.append(None)
                    continue
                drawn = draw_outline(img, [(b["x"], b["y"], b["w"], b["h"]) for b in boxes[i] or []])
                out.append(drawn.tobytes())
            cols = _passthrough(batch, keep + ["height", "width"])
            cols["image"] = pa.array(out, pa.binary())
            yield pa.RecordBatch.from_pydict(cols)
    return images.select(*keep, "height", "width", "n_channels", "data", "boxes").mapInArrow(
        run, _schema(images, keep) + ", height int, width int, image binary")


def png_files(images: DataFrame, keep: list[str], pixels: str, height: str, width: str) -> DataFrame:
    """Encode B-G-R pixel bytes as PNG ``content``."""
    def run(batches):
        for batch in portions(batches):
            ps, hs, ws = _columns(batch, pixels, height, width)
            out = []
            for p, h, w in zip(ps, hs, ws):
                out.append(None if p is None else
                           encode_png(np.frombuffer(p, dtype=np.uint8).reshape(h, w, 3)))
            cols = _passthrough(batch, keep)
            cols["content"] = pa.array(out, pa.binary())
            yield pa.RecordBatch.from_pydict(cols)
    return images.select(*keep, pixels, height, width).mapInArrow(
        run, _schema(images, keep) + ", content binary")


def _schema(df: DataFrame, keep: list[str]) -> str:
    ship_package(df.sparkSession)
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join(f"`{k}` {fields[k]}" for k in keep)
