"""Per-image helpers run inside Arrow batches on executors: PNG decode, resize, statistics.

Spark's image source reads files, but the archive arrives as a table of file
bytes, so decoding happens in Python workers. The decoder covers PNG of every
colour type and bit depth, interlaced or not, and reports anything else, empty
or truncated bytes included, as undecodable.
"""

from __future__ import annotations

import sys
import struct
import zlib

import numpy as np
from pyspark import cloudpickle

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}

# First column and row, and the steps between columns and rows, of each interlace pass.
_WHOLE = [(0, 0, 1, 1)]
_PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo PNG scanline filters; ``rows`` holds the filter byte in column 0.

    None, Up and Sub are whole-row NumPy operations (Sub is a running sum per
    channel that wraps at 256). Average and Paeth depend on the pixels to the left
    and above, so such images are restored along diagonals, all rows at once.
    """
    height, width = rows.shape[0], rows.shape[1] - 1
    kinds = rows[:, 0].astype(np.int64)
    if kinds.max() > 4:
        raise ValueError("unknown PNG filter")
    if kinds.max() > 2:
        return _unfilter_diagonals(rows[:, 1:].reshape(height, width // bpp, bpp), kinds).reshape(height, width)
    out = np.zeros((height, width), dtype=np.uint8)
    prior = np.zeros(width, dtype=np.uint8)
    for y in range(height):
        line = rows[y, 1:]
        if kinds[y] == 1:
            prior = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        else:
            prior = line + prior if kinds[y] == 2 else line
        out[y] = prior
    return out


def _unfilter_diagonals(lines: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Restore filtered ``(h, w, bytes)`` pixels; those on a diagonal depend on earlier diagonals only."""
    height, width, size = lines.shape
    out = np.zeros((height + 1, width + 1, size), dtype=np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_up, to_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[y][:, None], [0, left, up, (left + up) >> 1, nearest])
        out[y + 1, x + 1] = (lines[y, x] + guess) & 255
    return out[1:, 1:].astype(np.uint8)


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Sample values of unfiltered rows as ``(h, w, channels)``."""
    if depth == 16:
        values = rows.reshape(len(rows), -1, 2).astype(np.uint16)
        values = values[:, :, 0] << 8 | values[:, :, 1]
    elif depth == 8:
        values = rows
    else:
        bits = np.unpackbits(rows, axis=1).reshape(len(rows), -1, depth)
        values = bits @ (1 << np.arange(depth)[::-1]).astype(np.uint8)
    return values[:, : width * channels].reshape(len(rows), width, channels)


def _pixels(raw: bytes, width: int, height: int, channels: int, depth: int, interlaced: bool) -> np.ndarray:
    """All samples of an image from its decompressed data; raises ValueError if there is too little."""
    out = np.zeros((height, width, channels), dtype=np.uint16 if depth == 16 else np.uint8)
    place = 0
    for left, top, across, down in _PASSES if interlaced else _WHOLE:
        columns, lines = -(-(width - left) // across), -(-(height - top) // down)
        if columns <= 0 or lines <= 0:
            continue
        stride = -(-columns * channels * depth // 8) + 1
        rows = np.frombuffer(raw, dtype=np.uint8, count=lines * stride, offset=place).reshape(lines, stride)
        place += lines * stride
        out[top::down, left::across] = _samples(_unfilter(rows, max(1, channels * depth // 8)), columns, channels, depth)
    return out


def decode_png_rgb(data: bytes | None) -> np.ndarray | None:
    """Decode PNG bytes to an ``(h, w, 3)`` uint8 RGB array, or None if they do not decode.

    Chunks must be complete with valid checksums up to IEND, and the image data
    must decompress fully. Grey is copied to three channels; alpha is dropped.
    """
    if not data or len(data) < 8 or data[:8] != PNG_SIGNATURE:
        return None
    pos, header, palette, parts, ended = 8, None, None, [], False
    try:
        while pos + 12 <= len(data):
            (length,) = struct.unpack(">I", data[pos : pos + 4])
            kind = data[pos + 4 : pos + 8]
            end = pos + 12 + length
            if end > len(data):
                return None
            body = data[pos + 8 : pos + 8 + length]
            if zlib.crc32(kind + body) & 0xFFFFFFFF != struct.unpack(">I", data[pos + 8 + length : end])[0]:
                return None
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"PLTE":
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif kind == b"IDAT":
                parts.append(body)
            elif kind == b"IEND":
                ended = True
                break
            pos = end
        if not ended or header is None:
            return None
        width, height, depth, color, _, _, interlace = header
        if depth not in _DEPTHS.get(color, ()) or interlace > 1 or width == 0 or height == 0:
            return None
        channels = _CHANNELS[color]
        inflater = zlib.decompressobj()
        raw = inflater.decompress(b"".join(parts))
        if not inflater.eof:
            return None
        pixels = _pixels(raw, width, height, channels, depth, interlace == 1)
    except (ValueError, zlib.error, struct.error, IndexError):
        return None
    if color == 3:
        if palette is None or int(pixels.max()) >= len(palette):
            return None
        return palette[pixels[:, :, 0]]
    if depth != 8:
        # To the full range of eight bits, rounded.
        pixels = ((pixels.astype(np.uint32) * 255 * 2 + (1 << depth) - 1) // (2 * ((1 << depth) - 1))).astype(np.uint8)
    if channels in (1, 2):
        return np.repeat(pixels[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(pixels[:, :, :3])


def _bicubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    near = ((a + 2.0) * x - (a + 3.0)) * x * x + 1.0
    far = (((x - 5.0) * x + 8.0) * x - 4.0) * a
    return np.where(x < 1.0, near, np.where(x < 2.0, far, 0.0))


#: Pairs of sizes whose weights a worker keeps; an archive of photos may hold thousands of sizes.
WEIGHTS_KEPT = 64
_WEIGHTS: dict[tuple[int, int], np.ndarray] = {}


def resample_weights(in_size: int, out_size: int) -> np.ndarray:
    """``(out, in)`` bicubic weights, widened when shrinking (antialiasing), rows summing to 1.

    Weights depend only on the two sizes, so those of the latest pairs are kept for the images that follow.
    """
    cached = _WEIGHTS.get((in_size, out_size))
    if cached is not None:
        return cached
    scale = in_size / out_size
    filter_scale = max(scale, 1.0)
    support = 2.0 * filter_scale
    weights = np.zeros((out_size, in_size))
    for i in range(out_size):
        center = (i + 0.5) * scale
        lo = max(int(center - support + 0.5), 0)
        hi = min(int(center + support + 0.5), in_size)
        taps = _bicubic((np.arange(lo, hi) - center + 0.5) / filter_scale)
        total = taps.sum()
        if total != 0:
            weights[i, lo:hi] = taps / total
    if len(_WEIGHTS) >= WEIGHTS_KEPT:
        del _WEIGHTS[next(iter(_WEIGHTS))]
    _WEIGHTS[(in_size, out_size)] = weights
    return weights


def _round8(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0, 255)


def resize_rgb(pixels: np.ndarray, side: int) -> np.ndarray:
    """Bicubic resize to ``side`` x ``side``, width pass then height pass, 8-bit between passes."""
    height, width = pixels.shape[:2]
    out = pixels.astype(np.float64)
    if width != side:
        out = _round8(np.einsum("ow,hwc->hoc", resample_weights(width, side), out))
    if height != side:
        out = _round8(np.einsum("oh,hwc->owc", resample_weights(height, side), out))
    return out


def channel_statistics(thumbs: np.ndarray) -> np.ndarray:
    """18 statistics per image of a ``(n, pixels, 3)`` batch in [0, 1].

    Order: mean R, G, B; population std; min; max; 25th and 75th percentile
    (linear interpolation).
    """
    return np.concatenate(
        [
            thumbs.mean(axis=1),
            thumbs.std(axis=1),
            thumbs.min(axis=1),
            thumbs.max(axis=1),
            np.quantile(thumbs, 0.25, axis=1),
            np.quantile(thumbs, 0.75, axis=1),
        ],
        axis=1,
    )
