"""Gallery jobs end to end, on small images made up for the tests."""

import datetime as dt

import numpy as np

from glimmer.operators import faces, pixels, store
from glimmer.plans import gallery
from glimmer.sources.blobs import export_files


def photo(seed, side=40):
    rng = np.random.default_rng(seed)
    rows = np.cumsum(rng.normal(0, 12, side)) + 120
    return np.clip(np.repeat(rows[:, None, None], side, 1).repeat(3, 2), 0, 255).astype(np.uint8)


def profile(seed):
    return [int(v) for v in pixels.photo_profile(photo(seed))]


def distance(photo_seed, probe_seed):
    d = np.subtract(profile(photo_seed), profile(probe_seed))
    return int(((d - d.sum() // 30) ** 2 // 30).sum())


def test_folders_match_like_an_exhaustive_scan(spark, work):
    names = {f"a/{n}.jpg": n for n in range(12)} | {"b/deep/_3.jpg": 20, "7.jpg": 21}
    photos = [(path, pixels.encode_png(photo(seed))) for path, seed in names.items()]
    photos += [("a/bad.jpg", b"not an image"), ("a/0-1.jpg", pixels.encode_png(photo(30)))]
    probes = [(f"{n}.jpg", pixels.encode_png(photo(n))) for n in (3, 20, 30, 31)] + [("empty.jpg", b"")]
    for rows, name in ((photos, "photos"), (probes, "uploads")):
        files = spark.createDataFrame(rows, "name string, content binary")
        export_files(files, f"{work}/{name}", "name", "content", f"{work}/{name}_manifest")
    found = gallery.match_folders(spark, f"{work}/photos", f"{work}/uploads", work).collect()
    want = {f"{n}.jpg": min((distance(seed, n), path) for path, seed in names.items()) for n in (3, 20, 30, 31)}
    assert {r.probe: (r.distance, r.photo) for r in found} == want
    assert [r.path for r in spark.read.parquet(f"{work}/gallery/undecodable").collect()] == ["a/bad.jpg"]


def test_refresh_profiles_only_due_photos(spark, work):
    day = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    now = int(day.timestamp() * 1000)
    png = pixels.encode_png
    files = spark.createDataFrame(
        [("/x/new.jpg", png(photo(1))), ("/x/stale.jpg", png(photo(2))), ("/x/fresh.jpg", png(photo(3))),
         ("/x/invalid.jpg", png(photo(4))), ("/x/broken.jpg", b"junk"), ("/a/new.jpg", png(photo(5)))],
        "path string, content binary").selectExpr("path", "substring_index(path, '/', -1) name", "content") \
        .crossJoin(spark.createDataFrame([(day,)], "modified timestamp"))
    stored = spark.createDataFrame(
        [("stale", profile(9), True, now - 1), ("fresh", profile(9), True, now), ("invalid", None, False, now + 5),
         ("broken", profile(9), True, 1)], "row_key string, feature array<int>, valid boolean, version bigint")
    got = {r.row_key: (r.reason, r.feature, r.version) for r in gallery.refresh_stale(files, stored, work).collect()}
    assert got == {"new": ("missing", profile(1), now), "stale": ("stale", profile(2), now),
                   "invalid": ("invalid", profile(4), now + 6), "broken": ("stale", None, now)}
    refreshed = spark.read.parquet(f"{work}/refreshed_store")
    assert {r.row_key: r.feature for r in refreshed.collect()} == {
        "new": profile(1), "stale": profile(2), "invalid": profile(4), "fresh": profile(9), "broken": profile(9)}
    again = gallery.refresh_stale(files, refreshed, f"{work}/again").collect()
    assert [r.row_key for r in again] == ["broken"]


def test_outlined_images_have_short_distinct_names(spark):
    paths = ["/a/x/" + "c" * 250 + ".jpg", "/b/x/" + "c" * 250 + ".jpg", "/a/x/1.jpg", "/b/x/1.jpg"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    names = [r[0] for r in df.select(faces.annotated_file_name(df.path)).collect()]
    assert len(set(names)) == 4 and max(map(len, names)) < 200 and names[2].startswith("x_1.jpg_")


def test_other_columns_of_any_name_pass_through_decoding(spark, work):
    df = spark.createDataFrame([("a", 7, "f", pixels.encode_png(photo(1)))],
                               "path string, length long, file_name string, content binary")
    row = gallery.decode_files(df, work, pixels.profiles).first()
    assert (row.length, row.file_name, row.profile) == (7, "f", profile(1))


def test_image_table_holds_files_and_profiles(spark, work):
    png = pixels.encode_png(photo(5))
    rows = [("b/one.jpg", "one.jpg", png), ("a/one.jpg", "one.jpg", b"older"), ("bad.jpg", "bad.jpg", b"no image"),
            ("empty.jpg", "empty.jpg", None), ("x-1.jpg", "x-1.jpg", png)]
    files = spark.createDataFrame(rows, "path string, name string, content binary")
    cells = {(r.row_key, r.column_name): bytes(r.value) for r in gallery.image_table(files, work).collect()}
    printed = "[" + ", ".join(map(str, profile(5))) + "]"
    assert cells == {("one", "data:jpg"): png, ("one", "data:feature"): printed.encode(),
                     ("bad", "data:jpg"): b"no image", ("empty", "data:jpg"): b""}
    assert {r.row_key for r in spark.read.parquet(f"{work}/undecodable").collect()} == {"bad", "empty"}


def test_altered_copies_are_searched_like_an_exhaustive_scan(spark, work):
    sizes = {"a": 40, "b": 41, "c": 24, "d": 9, "e": 1, "same1": 40, "same2": 40}
    seeds = {name: 50 if name.startswith("same") else i for i, name in enumerate(sizes)}
    images = {name: photo(seeds[name], side) for name, side in sizes.items()}
    rows = [(f"/g/{name}.jpg", f"{name}.jpg", pixels.encode_png(image)) for name, image in images.items()]
    rows += [("/g/bad.jpg", "bad.jpg", b"not an image"), ("/g/none.jpg", "none.jpg", None)]
    found = gallery.search_altered(spark.createDataFrame(rows, "path string, name string, content binary"), work,
                                   r"^[a-z0-9]+\.jpg$").collect()

    def cut(image):
        tenth = len(image) // 10
        return image[tenth:len(image) - tenth, tenth:len(image) - tenth]

    changes = {"brighter": lambda x: np.clip(x.astype(int) + 40, 0, 255).astype(np.uint8), "mirrored": np.fliplr,
               "turned": lambda x: np.rot90(x, 2), "cropped": cut}
    own = {name: pixels.photo_profile(image) for name, image in images.items()}
    want = {}
    for name, image in images.items():
        for change, alter in changes.items():
            altered = pixels.photo_profile(alter(image))
            gaps = {other: np.subtract(p, altered) for other, p in own.items()}
            best = min((int(((d - d.sum() // 30) ** 2 // 30).sum()), other) for other, d in gaps.items())
            want[name, change] = (best[1], best[0], best[1] == name)
    assert {(r.row_key, r.change): (r.nearest, r.distance, r.found) for r in found} == want
    shares = {r.change: r.photos for r in spark.read.parquet(f"{work}/found_shares").collect()}
    assert shares == dict.fromkeys(changes, 7)


def test_looking_up_images_leaves_their_bytes_in_place(spark, work):
    rows = [(f"/g/{i}.jpg", f"{i}.jpg", bytes([i])) for i in range(40)]
    blobs = gallery.ingest_gallery(spark.createDataFrame(rows, "path string, name string, content binary"), work)
    stems = spark.createDataFrame([(str(i),) for i in range(30, 50)] * 2, "row_key string")
    found = store.lookup_images(stems, blobs)
    assert {r.row_key: (r.found, r.content) for r in found.collect()} == {
        str(i): (i < 40, bytes([i]) if i < 40 else None) for i in range(30, 50)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a store of any real size
    try:
        plan = store.lookup_images(stems, blobs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan and plan.count("Exchange ") == 1  # only the stems move
