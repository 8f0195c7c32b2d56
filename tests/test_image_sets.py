"""JPEG photos, near copies, varied batches and drift, against Spark's decoder and direct computation."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from groupaudit.functions.imaging import resize_rgb
from groupaudit.functions.jpeg import decode_jpeg_rgb
from groupaudit.operators import image_variety, near_images
from groupaudit.operators.images import decode_rgb, spread_for_decoding
from groupaudit.plans import jobs
from groupaudit.sources.tables import read_table


@pytest.fixture(scope="module")
def photos(spark, medium_tables):
    return {r.path: bytes(r.content) for r in read_table(spark, medium_tables, "photo_files").select("path", "content").collect()}


def jvm_jpeg(spark, pixels: np.ndarray, quality: float) -> bytes:
    """The pixels as JPEG from Java's encoder, which halves the resolution of the colours."""
    jvm, height, width = spark._jvm, *pixels.shape[:2]
    image = jvm.java.awt.image.BufferedImage(width, height, 1)
    for y in range(height):
        for x in range(width):
            r, g, b = map(int, pixels[y, x])
            image.setRGB(x, y, r << 16 | g << 8 | b)
    out = jvm.java.io.ByteArrayOutputStream()
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    settings = writer.getDefaultWriteParam()
    settings.setCompressionMode(2)
    settings.setCompressionQuality(quality)
    stream = jvm.javax.imageio.ImageIO.createImageOutputStream(out)
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, None), settings)
    stream.flush()
    return bytes(out.toByteArray())


def test_photos_decode_as_in_sparks_image_source(spark, photos, tmp_path):
    chance = np.random.default_rng(2)
    smooth = resize_rgb(chance.integers(0, 256, (5, 5, 3)).astype(np.uint8), 61)[:43].astype(np.uint8)
    contents = [*photos.values(), jvm_jpeg(spark, smooth, 0.9), jvm_jpeg(spark, smooth[:1, :1], 0.5)]
    for number, content in enumerate(contents):
        (tmp_path / f"{number}.jpg").write_bytes(content)
    rows = spark.read.format("image").option("dropInvalid", "false").load(str(tmp_path)).select("image.*").collect()
    # Empty files are left out by the image source.
    assert len(rows) == sum(map(bool, contents))
    for row in rows:
        ours = decode_jpeg_rgb(contents[int(os.path.basename(row.origin)[:-4])])
        if row.height < 1:
            assert ours is None
            continue
        theirs = np.frombuffer(bytes(row.data), dtype=np.uint8).reshape(row.height, row.width, row.nChannels)
        theirs = np.repeat(theirs, 3, axis=2) if row.nChannels == 1 else theirs[:, :, 2::-1]
        away = np.abs(ours.astype(int) - theirs)
        assert ours.shape == theirs.shape and away.mean() < 0.6 and away.max() <= 6


def test_damaged_photos_do_not_decode(photos):
    good = next(content for content in photos.values() if decode_jpeg_rgb(content) is not None)
    assert all(decode_jpeg_rgb(data) is None for data in (None, b"", good[:40], good[: len(good) // 2], b"\xff\xd8\xff\xd9", good[:-2]))


def test_archives_of_many_files_are_decoded_where_they_are_read(spark, tmp_path):
    spark.range(800).select(F.col("id").cast("string").alias("path"), F.lit(b"x").alias("content")).repartition(16).write.parquet(str(tmp_path / "many"))
    plan = lambda df: spread_for_decoding(df)._jdf.queryExecution().executedPlan().toString()
    many = spark.read.parquet(str(tmp_path / "many"))
    assert "Exchange" not in plan(many)
    many.coalesce(1).write.parquet(str(tmp_path / "one"))
    assert "Exchange" in plan(spark.read.parquet(str(tmp_path / "one")))


def test_larger_archives_take_more_tasks(spark, tmp_path, monkeypatch):
    from groupaudit.operators import images

    spark.range(800).select(F.col("id").cast("string").alias("path"), F.lit(1).alias("length"), F.lit(b"x").alias("content")).repartition(16).write.parquet(str(tmp_path / "many"))
    many = spark.read.parquet(str(tmp_path / "many"))
    monkeypatch.setattr(images, "IMAGES_PER_TASK", 20)
    held = spread_for_decoding(many).rdd.glom().map(len).collect()
    assert len(held) >= 40 and sum(held) == 800 and max(held) <= 40
    monkeypatch.setattr(images, "IMAGES_PER_TASK", 4_000)
    monkeypatch.setattr(images, "BYTES_PER_TASK", 10)
    assert spread_for_decoding(many).rdd.getNumPartitions() >= 80


def test_photos_of_one_brightness_and_other_colours_do_not_meet():
    weights = near_images.contrast_weights(8)[:, : near_images.CELL_MEANS]
    red, blue = (np.tile(colour, 64) / 255 for colour in ((200, 50, 50), (50, 50, 200)))
    assert np.abs((red - blue) @ weights / 192).max() > 0.1


def test_near_copies_match_all_pairs(spark, medium_tables, photos):
    small = {"train": [], "test": []}
    for path, content in photos.items():
        split = path.split("/")[-2]
        rgb = decode_rgb(content) if content else None
        if path.endswith(".jpg") and split in small and rgb is not None:
            small[split].append((path, resize_rgb(rgb, 32).ravel() / 255))
    for limit in (0.02, 0.1):
        wanted = {(a, b): np.abs(x - y).mean() for a, x in small["train"] for b, y in small["test"] if np.abs(x - y).mean() <= limit}
        found = {(r.train_path, r.test_path): r.difference for r in jobs.photo_near_copies(spark, medium_tables, limit).collect()}
        assert found.keys() == wanted.keys() and len(found) > 10
        assert all(abs(found[pair] - wanted[pair]) < 1e-9 for pair in found)


def test_planted_copies_are_found_at_other_sizes_and_qualities(spark):
    chance = np.random.default_rng(9)
    pictures = [resize_rgb(chance.integers(0, 256, (4, 4, 3)).astype(np.uint8), 48).astype(np.uint8) for _ in range(12)]
    copies = [jvm_jpeg(spark, resize_rgb(p, 32 + i).astype(np.uint8), 0.75) for i, p in enumerate(pictures)]
    black = jvm_jpeg(spark, np.zeros((40, 40, 3), dtype=np.uint8), 0.9)
    first = [(f"a{i}", jvm_jpeg(spark, p, 0.95)) for i, p in enumerate(pictures)] + [("none", b""), ("bad", b"x")] + [(f"dark{i}", black) for i in range(20)]
    second = [(f"b{i}", c) for i, c in enumerate(copies)] + [(f"black{i}", black) for i in range(30)]
    sides = [near_images.thumbnail_means(spark.createDataFrame([(p, len(c), c) for p, c in rows], "path string, length long, content binary")) for rows in (first, second)]
    assert {r.path: r.decode_status for r in sides[0].filter("decode_status != 'ok'").collect()} == {"none": "empty", "bad": "undecodable"}
    pairs = [(r.path_a, r.path_b) for r in near_images.near_copies(*sides).collect()]
    assert {p for p in pairs if p[0][0] == "a"} == {(f"a{i}", f"b{i}") for i in range(12)}
    assert len(pairs) == 12 + 20 * 30
    assert near_images.near_copies(sides[0].limit(0), sides[1]).count() == 0


@pytest.mark.parametrize("farthest", [2_000, 3])
def test_varied_batch_chooses_the_farthest_first(spark, farthest, monkeypatch):
    monkeypatch.setattr(image_variety, "FARTHEST", farthest)
    chance = np.random.default_rng(4)
    points = np.round(chance.random((60, 18)), 2)
    points[40:] = points[0]
    rows = [(f"i{n:02}", p.tolist()) for n, p in enumerate(points)]
    chosen = [0]
    while len(chosen) < 8:
        away = np.sqrt(((points[:, None] - points[chosen]) ** 2).sum(axis=2)).min(axis=1)
        chosen.append(int(away.argmax()))
    away = np.sqrt(((points[:, None] - points[sorted(chosen)]) ** 2).sum(axis=2))
    nearest = away.argmin(axis=1)
    wanted = {(f"i{c:02}", int((nearest == n).sum()), round(away[nearest == n, n].max(), 9)) for n, c in enumerate(sorted(chosen))}
    frame = spark.createDataFrame(rows, "image string, features array<double>").repartition(3)
    assert {(r.image, r.covered, round(r.radius, 9)) for r in image_variety.varied_batch(frame, 8).collect()} == wanted
    everything = image_variety.varied_batch(frame, 100).collect()
    assert len(everything) == 60 and sum(r.covered for r in everything) == 60 and max(r.radius for r in everything) == 0
    assert image_variety.varied_batch(frame.limit(0)).count() == 0


def test_drift_is_the_area_between_the_distributions(spark):
    chance = np.random.default_rng(6)
    train, test = chance.random((500, 18)), np.clip(chance.random((300, 18)) * 0.7 + np.arange(18) / 60, 0, 1)
    rows = [(side, p.tolist()) for side, points in (("train", train), ("test", test)) for p in points]
    found = image_variety.feature_drift(spark.createDataFrame(rows, "split string, features array<double>")).collect()
    grid = (np.arange(200_000) + 0.5) / 200_000
    for r in found:
        i = int(r.feature.rsplit("_", 1)[1])
        level = [np.searchsorted(np.sort(side[:, i]), grid) / len(side) for side in (train, test)]
        assert abs(r.distance - np.abs(level[0] - level[1]).mean()) < 1e-3
        assert abs(r.mean_change - (test[:, i].mean() - train[:, i].mean())) < 1e-9
    assert len(found) == 18
    alone = image_variety.feature_drift(spark.createDataFrame(rows[:5], "split string, features array<double>")).collect()
    assert {(r.train_images, r.test_images, r.distance, r.mean_change) for r in alone} == {(5, 0, None, None)}
