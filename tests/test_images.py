"""PNG decoding, resizing and channel statistics on images built here.

The images are generated in the test: solid colours, gradients with every
PNG row filter, grey images, and truncated or empty bytes.
"""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pytest

from groupaudit.functions.imaging import channel_statistics, decode_png_rgb, resample_weights, resize_rgb
from groupaudit.operators.images import image_decode_failures, image_features


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_png(pixels: np.ndarray, filters=(0,)) -> bytes:
    """A minimal PNG encoder: grey (h, w) or RGB (h, w, 3), rows filtered in turn with ``filters``."""
    grey = pixels.ndim == 2
    h, w = pixels.shape[:2]
    bpp = 1 if grey else 3
    flat = pixels.reshape(h, w * bpp).astype(np.int32)
    raw = bytearray()
    prior = np.zeros(w * bpp, dtype=np.int32)
    for y in range(h):
        kind = filters[y % len(filters)]
        line = flat[y]
        out = []
        for x in range(w * bpp):
            left = line[x - bpp] if x >= bpp else 0
            up = prior[x]
            ul = prior[x - bpp] if x >= bpp else 0
            pred = [0, left, up, (left + up) >> 1, _paeth(left, up, ul)][kind]
            out.append((int(line[x]) - pred) & 0xFF)
        raw.append(kind)
        raw.extend(out)
        prior = line
    header = struct.pack(">IIBBBBB", w, h, 8, 0 if grey else 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(bytes(raw))) + _chunk(b"IEND", b"")


def gradient(h, w):
    y, x = np.mgrid[0:h, 0:w]
    return np.stack([(x * 37 + y * 11) % 256, (x * 5 + y * 53) % 256, (x * y * 7) % 256], axis=2).astype(np.uint8)


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_every_row_filter_round_trips(filters):
    pixels = gradient(9, 13)
    assert np.array_equal(decode_png_rgb(encode_png(pixels, filters)), pixels)


def test_grey_is_copied_to_three_channels():
    grey = (np.arange(6 * 7).reshape(6, 7) * 5 % 256).astype(np.uint8)
    rgb = decode_png_rgb(encode_png(grey, (4,)))
    assert rgb.shape == (6, 7, 3) and all(np.array_equal(rgb[:, :, c], grey) for c in range(3))


def test_broken_bytes_do_not_decode():
    good = encode_png(gradient(8, 8))
    assert decode_png_rgb(b"") is None
    assert decode_png_rgb(good[: len(good) // 2]) is None
    assert decode_png_rgb(good[:-12]) is None
    assert decode_png_rgb(b"not a png at all") is None


def test_solid_red_statistics():
    red = np.zeros((7, 11, 3), dtype=np.uint8)
    red[:, :, 0] = 255
    thumb = resize_rgb(decode_png_rgb(encode_png(red)), 32).reshape(1, -1, 3) / 255.0
    stats = channel_statistics(thumb)[0]
    assert np.allclose(stats[0:3], [1, 0, 0]) and np.allclose(stats[3:6], 0)
    assert np.allclose(stats[6:9], [1, 0, 0]) and np.allclose(stats[9:12], [1, 0, 0])
    assert np.allclose(stats[12:15], [1, 0, 0]) and np.allclose(stats[15:18], [1, 0, 0])


def test_resample_weights_sum_to_one():
    for n_in in (6, 14, 32, 64, 100):
        w = resample_weights(n_in, 32)
        assert w.shape == (32, n_in) and np.allclose(w.sum(axis=1), 1.0)


def test_decoder_agrees_with_spark_image_source(spark, tmp_path):
    images = {f"img{i}.png": gradient(6 + i, 14 - i) for i in range(6)}
    for i, (name, pixels) in enumerate(images.items()):
        (tmp_path / name).write_bytes(encode_png(pixels, ((i % 5),)))
    decoded = spark.read.format("image").load(str(tmp_path)).collect()
    assert len(decoded) == len(images)
    for row in decoded:
        img = row.image
        bgr = np.frombuffer(bytes(img.data), dtype=np.uint8).reshape(img.height, img.width, img.nChannels)
        ours = decode_png_rgb((tmp_path / os.path.basename(img.origin)).read_bytes())
        assert np.array_equal(bgr[:, :, ::-1], ours)


def test_image_features_status_and_zeros(spark):
    import datetime as dt

    red = np.zeros((8, 8, 3), dtype=np.uint8)
    red[:, :, 0] = 255
    files = spark.createDataFrame(
        [
            ("file:/archive/lesions/train/ok.png", dt.datetime(2025, 1, 1), 1, encode_png(red)),
            ("file:/archive/lesions/train/broken.png", dt.datetime(2025, 1, 1), 1, encode_png(red)[:30]),
            ("file:/archive/lesions/train/empty.png", dt.datetime(2025, 1, 1), 0, b""),
            ("file:/archive/lesions/train/ok.json", dt.datetime(2025, 1, 1), 2, b"{}"),
        ],
        "path string, modificationTime timestamp, length long, content binary",
    )
    meta = spark.createDataFrame(
        [("ok", "train", "50", "male"), ("broken", "train", "50", "male"), ("empty", "train", "50", "male"),
         ("none", "train", "50", "male"), ("ok", "train", "50", "male")],
        "image string, split string, age_approx string, sex string",
    )
    got = {r.image: (r.image_status, r.features) for r in image_features(meta, files).collect()}
    assert len(got) == 4
    assert got["ok"][0] == "ok" and got["ok"][1][:3] == pytest.approx([1.0, 0.0, 0.0])
    assert got["broken"] == ("corrupt", [0.0] * 18)
    assert got["empty"] == ("corrupt", [0.0] * 18)
    assert got["none"] == ("absent", [0.0] * 18)
    failures = {r.path: r.reason for r in image_decode_failures(files).collect()}
    assert failures == {"file:/archive/lesions/train/broken.png": "undecodable", "file:/archive/lesions/train/empty.png": "empty"}


def test_image_folder_matches_the_archive_table(spark, tmp_path):
    import datetime as dt

    folder = tmp_path / "lesions" / "train"
    folder.mkdir(parents=True)
    images = {"a": gradient(9, 13), "b": gradient(14, 6), "c": (np.arange(7 * 8).reshape(7, 8) * 3 % 256).astype(np.uint8)}
    rows = []
    for name, pixels in images.items():
        data = encode_png(pixels, (4, 1, 2))
        (folder / f"{name}.png").write_bytes(data)
        rows.append((f"file:/archive/lesions/train/{name}.png", dt.datetime(2025, 1, 1), len(data), data))
    # A made-up damaged file.
    (folder / "d.png").write_bytes(encode_png(gradient(8, 8))[:40])
    from groupaudit.operators.images import decode_archive, decode_image_folder

    from_folder = {r.path.rsplit("/", 1)[-1]: r for r in decode_image_folder(spark, str(tmp_path / "lesions"), "*.png").collect()}
    table = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
    from_table = {r.path.rsplit("/", 1)[-1]: r for r in decode_archive(table).collect()}
    assert from_folder["d.png"].decode_status == "undecodable"
    for name in ("a.png", "b.png", "c.png"):
        assert from_folder[name].decode_status == "ok"
        assert from_folder[name].features == pytest.approx(from_table[name].features, abs=1e-12)


def packed_png(samples: np.ndarray, color: int, depth: int, interlaced: bool, palette: bytes = b"") -> bytes:
    """A PNG of any depth, unfiltered, from ``(h, w, channels)`` sample values."""
    height, width, _ = samples.shape
    passes = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)] if interlaced else [(0, 0, 1, 1)]
    data = b""
    for x, y, dx, dy in passes:
        for row in samples[y::dy, x::dx]:
            if row.size:
                bits = "".join(format(int(v), f"0{depth}b") for v in row.ravel())
                bits += "0" * (-len(bits) % 8)
                data += b"\0" + int(bits, 2).to_bytes(len(bits) // 8, "big")
    header = struct.pack(">IIBBBBB", width, height, depth, color, 0, 0, int(interlaced))
    chunks = [_chunk(b"IHDR", header)] + ([_chunk(b"PLTE", palette)] if palette else [])
    return b"\x89PNG\r\n\x1a\n" + b"".join([*chunks, _chunk(b"IDAT", zlib.compress(data)), _chunk(b"IEND", b"")])


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("color, depth", [(0, 1), (0, 2), (0, 4), (0, 8), (0, 16), (2, 8), (2, 16), (3, 1), (3, 2), (3, 4), (3, 8), (4, 8), (4, 16), (6, 8), (6, 16)])
def test_every_kind_of_png_decodes(spark, tmp_path, color, depth, interlaced):
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color]
    random = np.random.default_rng(depth)
    samples = random.integers(0, 1 << depth, (11, 13, channels))
    palette = random.integers(0, 256, (1 << depth, 3)).astype(np.uint8) if color == 3 else None
    data = packed_png(samples, color, depth, interlaced, palette.tobytes() if color == 3 else b"")
    if color == 3:
        wanted = palette[samples[:, :, 0]]
    else:
        scaled = np.floor(samples * 255 / ((1 << depth) - 1) + 0.5).astype(np.uint8)
        wanted = scaled[:, :, :3] if channels >= 3 else np.repeat(scaled[:, :, :1], 3, axis=2)
    assert (decode_png_rgb(data) == wanted).all()
    if color in (2, 3):
        (tmp_path / "image.png").write_bytes(data)
        image = spark.read.format("image").load(str(tmp_path)).first().image
        theirs = np.frombuffer(image.data, dtype=np.uint8).reshape(11, 13, -1)[:, :, 2::-1]
        assert np.abs(theirs.astype(int) - wanted).max() <= (1 if depth == 16 else 0)


@pytest.mark.parametrize("with_pixels", [False, True])
def test_memory_of_decoding_does_not_follow_the_batch(with_pixels):
    import tracemalloc

    import pyarrow as pa

    from groupaudit.operators.images import _decode_batches

    n = 1_000
    contents = [encode_png(gradient(5, 4))] * (n - 1) + [b""]
    batch = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(n)], "content": contents})
    seen = []
    tracemalloc.start()
    for out in _decode_batches(32, with_pixels)(iter([batch])):
        seen += zip(out.column("path").to_pylist(), out.column("decode_status").to_pylist())
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == [(str(i), "ok" if i < n - 1 else "empty") for i in range(n)]
    # The thumbnails of all images take 25 MB.
    assert most < 12e6


def test_memory_of_resizing_does_not_follow_the_number_of_sizes():
    import tracemalloc

    tracemalloc.start()
    for size in range(1_000, 1_300):
        assert np.allclose(resample_weights(size, 32).sum(axis=1), 1.0)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    # The weights of all sizes take 88 MB.
    assert held < 24e6
