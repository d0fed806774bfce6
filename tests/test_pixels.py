"""Pixel kernels and the decode path through Spark's image source."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glimmer.operators import pixels
from glimmer.plans import gallery
from glimmer.sources.images import decode_content


def dense_weights(n_src, n_dst):
    places, weights = pixels.cubic_taps(n_src, n_dst)
    m = np.zeros((n_dst, n_src))
    np.add.at(m, (np.arange(n_dst)[:, None], places), weights)
    return m


def test_large_images_resize_like_the_dense_weights():
    img = np.random.default_rng(8).integers(0, 256, (701, 433, 3), dtype=np.uint8)
    exact = np.einsum("yh,hwc,xw->yxc", dense_weights(701, 30), img.astype(float), dense_weights(433, 20), optimize=True)
    assert np.abs(np.clip(exact, 0, 255) - pixels.resize_bicubic(img, 30, 20)).max() <= 0.5 + 1e-9


def test_half_size_weights_are_exact():
    m = dense_weights(60, 30)
    # Interior outputs weigh pixels 2i-1 .. 2i+2 by (-3, 19, 19, -3) / 32.
    assert np.allclose(m[5, 9:13], np.array([-3, 19, 19, -3]) / 32)
    assert np.allclose(m.sum(axis=1), 1.0)
    # Edge output repeats the first pixel.
    assert np.isclose(m[0, 0], 16 / 32)


def test_gray_weights():
    bgr = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [255, 255, 255]]], dtype=np.uint8)
    assert pixels.to_gray(bgr).tolist() == [[29, 150, 76, 255]]


def test_uniform_image_profile_is_flat():
    img = np.full((45, 70, 3), 77, dtype=np.uint8)
    assert pixels.photo_profile(img).tolist() == [77] * 30


def test_full_rows_profile():
    img = np.zeros((31, 4, 3), dtype=np.uint8)
    img[:, :, :] = np.arange(31, dtype=np.uint8)[:, None, None]
    assert pixels.photo_profile(img, resize=False).tolist() == list(range(30))
    assert pixels.photo_profile(img[:29], resize=False) is None


def test_outline_is_inside_the_box():
    img = np.zeros((40, 40, 3), dtype=np.uint8)
    out = pixels.draw_outline(img, [(2, 4, 20, 24)])
    green = (out == np.array([0, 255, 0], dtype=np.uint8)).all(axis=2)
    assert green[4, 2] and green[5, 21] and green[27, 10] and green[15, 3]
    assert not green[15, 4] and not green[3, 2] and not green[28, 2]
    assert green.sum() == 20 * 24 - 16 * 20


def image(h, w, seed):
    rng = np.random.default_rng(seed)
    return rng.integers(0, 256, size=(h, w, 3), dtype=np.uint8)


def test_png_round_trip_through_spark(spark, work):
    imgs = {f"k{i}": image(10 + i, 17 + 2 * i, i) for i in range(4)}
    rows = [(k, pixels.encode_png(v)) for k, v in imgs.items()]
    # Made-up bytes for the test: an empty file, junk and a truncated PNG.
    rows += [("empty", b""), ("junk", b"not an image at all"),
             ("truncated", pixels.encode_png(image(30, 30, 9))[:200])]
    df = spark.createDataFrame(rows, "path string, content binary")
    decoded = {r.path: r for r in gallery.decode_files(df, work).collect()}
    sums = {r.path: r.bgr_sum for r in gallery.decode_files(df, work, pixels.sample_sums).collect()}
    for k, v in imgs.items():
        r = decoded.pop(k)
        assert r.ok and np.array_equal(pixels.to_bgr(r.height, r.width, r.n_channels, r.data), v)
        assert sums.pop(k) == int(v.sum())
    assert set(decoded) == set(sums) == {"empty", "junk", "truncated"}
    assert not any(r.ok for r in decoded.values()) and not any(sums.values())


def test_pixels_stay_in_the_task_that_decodes_them(spark, work):
    df = spark.createDataFrame([("a", pixels.encode_png(image(60, 60, 3)))], "path string, content binary")
    plan = decode_content(df, "path", "content", f"{work}/blobs", pixels.profiles) \
        ._jdf.queryExecution().executedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join" in line)
    assert "MapInArrow" in plan[plan.index(join):] and "MapInArrow" not in plan[:plan.index(join)]


def test_resize_matches_kernel(spark, work):
    img = image(60, 60, 3)
    df = spark.createDataFrame([("a", pixels.encode_png(img))], "path string, content binary")
    row = gallery.decode_files(df, work, pixels.resize).first()
    want = pixels.resize_bicubic(img, 30, 30)
    assert np.array_equal(np.frombuffer(row.bgr, dtype=np.uint8).reshape(30, 30, 3), want)
    # Exact oracle for 60 -> 30: weights (-3, 19, 19, -3) / 32 on both axes.
    src = img.astype(np.float64)
    m = dense_weights(60, 30)
    exact = np.einsum("yh,hwc,xw->yxc", m, src, m)
    assert np.abs(np.clip(exact, 0, 255) - want).max() <= 0.5 + 1e-9


def test_images_are_handled_in_short_batches():
    import pyarrow as pa

    from glimmer.sources.blobs import portions
    batch = pa.record_batch({"n": list(range(300))})
    parts = list(portions(iter([batch, batch.slice(0, 0)])))
    assert [p.num_rows for p in parts] == [128, 128, 44, 0]
    assert pa.Table.from_batches(parts)["n"].to_pylist() == list(range(300))


def test_workers_get_images_in_short_batches(spark, work):
    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"file_name": batch.column("file_name"), "decoded_channels": batch.column("decoded_channels"),
                                              "together": pa.array([batch.num_rows] * batch.num_rows, pa.int64())})

    def together(images, keep):
        return images.select(*keep).coalesce(1).mapInArrow(rows, "file_name string, decoded_channels int, together long")

    setting = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    image = pixels.encode_png(np.zeros((4, 5, 3), np.uint8))
    files = spark.createDataFrame([(f"{i}.png", image) for i in range(300)], "path string, content binary")
    sizes = gallery.decode_files(files, work, together)
    assert sorted(r.together for r in sizes.collect()) == [44] * 44 + [128] * 256
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == setting
