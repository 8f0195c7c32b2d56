"""Decoding JPEG bytes in Arrow batches, where an archive keeps photos in a table.

Covers what cameras and image exports write by default: sequential Huffman
coding with 8 bits, grey or colour, any sampling of the colour channels, one or
several scans, with or without restarts. Progressive and arithmetic-coded
files, those with four channels and all that end early do not decode. An archive of
large photos kept as files is read faster by Spark's image source.
"""

from __future__ import annotations

import re
import struct
import sys
from array import array
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

JPEG_SIGNATURE = b"\xff\xd8\xff"


def _zigzag() -> list[int]:
    """Position in an 8 x 8 block, row by row, of each coefficient in stored order."""
    cells = [(x, y) for y in range(8) for x in range(8)]
    return [8 * y + x for x, y in sorted(cells, key=lambda c: (c[0] + c[1], c[1] if (c[0] + c[1]) % 2 else c[0]))]


ZIGZAG = _zigzag()


def _cosines() -> np.ndarray:
    place, wave = np.meshgrid(np.arange(8), np.arange(8), indexing="ij")
    return np.cos((2 * place + 1) * wave * np.pi / 16) * np.where(wave == 0, np.sqrt(1 / 8), 0.5)


@lru_cache(maxsize=64)
def _code_table(lengths: bytes, symbols: bytes) -> array:
    """For each possible next 16 bits, 256 times the length of the code they start with plus its symbol; 0 if none."""
    widths = [width for width, n in enumerate(lengths, 1) for _ in range(n)]
    if len(widths) > len(symbols):
        raise ValueError("incomplete code table")
    entries = np.array([width << 8 | symbol for width, symbol in zip(widths, symbols)], dtype="<u2")
    table = np.repeat(entries, [1 << 16 - width for width in widths])
    if len(table) > 1 << 16:
        raise ValueError("too many codes")
    return array("H", np.pad(table, (0, (1 << 16) - len(table))).tobytes())


def _next_bits(data: bytes) -> array:
    """For each bit of the data, the 16 bits from there on."""
    padded = np.frombuffer(data + b"\0\0\0", dtype=np.uint8).astype(np.uint32)
    three = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    return array("H", (three[:, None] >> np.arange(8, 0, -1)).astype("<u2").tobytes())


def _read_blocks(data: bytes, order: list[tuple[int, int, array, array]], out: list[np.ndarray]) -> None:
    """Decode one stretch without restarts: ``order`` lists component, block and the two code tables of each block."""
    bits, end = _next_bits(data), 8 * len(data)
    at = 0
    last = [0] * len(out)
    where: list[list[int]] = [[] for _ in out]
    values: list[list[int]] = [[] for _ in out]
    for component, block, first_codes, other_codes in order:
        k, codes = 0, first_codes
        places, found = where[component], values[component]
        while k < 64:
            code = codes[bits[at]]
            if not code:
                raise ValueError("unknown code")
            at += code >> 8
            size = code & 15
            if k:
                k += code >> 4 & 15
                if not size:
                    if code & 255 != 0xF0:
                        break
                    k += 1
                    continue
            value = 0
            if size:
                value = bits[at] >> 16 - size
                at += size
                if not value >> size - 1:
                    value -= (1 << size) - 1
            if not k:
                value = last[component] = last[component] + value
                codes = other_codes
            places.append(64 * block + ZIGZAG[k])
            found.append(value)
            k += 1
        if at > end:
            raise ValueError("data ends early")
    for component, coefficients in enumerate(out):
        coefficients.reshape(-1)[where[component]] = values[component]


def _widen(plane: np.ndarray, factor: int, axis: int) -> np.ndarray:
    """Stretch a channel; twofold ones blend a quarter of the neighbour in, as common decoders do."""
    if factor != 2:
        return np.repeat(plane, factor, axis=axis)
    plane = np.moveaxis(plane, axis, 0)
    before, after = np.concatenate([plane[:1], plane[:-1]]), np.concatenate([plane[1:], plane[-1:]])
    both = np.stack([3 * plane + before, 3 * plane + after], axis=1) / 4
    return np.moveaxis(both.reshape(-1, *plane.shape[1:]), 0, axis)


def _decode(data: bytes) -> np.ndarray:
    steps: dict[int, np.ndarray] = {}
    tables: dict[int, array] = {}
    parts, frame, restart, plain_rgb, at = [], None, 0, False, 2
    while data[at : at + 2] != b"\xff\xd9":
        if data[at] != 0xFF:
            raise ValueError("marker expected")
        kind = data[at + 1]
        if kind == 0xFF:
            at += 1
            continue
        (length,) = struct.unpack(">H", data[at + 2 : at + 4])
        body, at = data[at + 4 : at + 2 + length], at + 2 + length
        if kind == 0xDB:
            while body:
                wide = body[0] >> 4
                steps[body[0] & 15] = np.frombuffer(body[1 : 65 + 64 * wide], dtype=">u2" if wide else np.uint8).astype(np.float64)
                body = body[65 + 64 * wide :]
        elif kind == 0xC4:
            while body:
                n = sum(body[1:17])
                tables[body[0]] = _code_table(body[1:17], body[17 : 17 + n])
                body = body[17 + n :]
        elif kind in (0xC0, 0xC1):
            depth, height, width, n = struct.unpack(">BHHB", body[:6])
            if depth != 8 or n not in (1, 3) or not height or not width:
                raise ValueError("kind of image not covered")
            frame = [(body[6 + 3 * i], body[7 + 3 * i] >> 4, body[7 + 3 * i] & 15, body[8 + 3 * i]) for i in range(n)]
            if n == 1:
                frame = [(frame[0][0], 1, 1, frame[0][3])]
            most_across, most_down = max(f[1] for f in frame), max(f[2] for f in frame)
            units = (-(-width // (8 * most_across)), -(-height // (8 * most_down)))
            parts = [np.zeros((units[1] * down * units[0] * across, 64)) for _, across, down, _ in frame]
        elif 0xC2 <= kind <= 0xCF and kind not in (0xC8, 0xCC):
            raise ValueError("coding not covered")
        elif kind == 0xDD:
            (restart,) = struct.unpack(">H", body[:2])
        elif kind == 0xEE and body[:5] == b"Adobe":
            plain_rgb = body[11] == 0
        elif kind == 0xDA:
            if frame is None:
                raise ValueError("scan before frame")
            chosen = [(next(i for i, f in enumerate(frame) if f[0] == body[1 + 2 * j]), body[2 + 2 * j]) for j in range(body[0])]
            groups = []
            if len(chosen) == 1:
                i, codes = chosen[0]
                _, across, down, _ = frame[i]
                columns, rows = -(-width * across // (8 * most_across)), -(-height * down // (8 * most_down))
                groups = [[(i, y * units[0] * across + x, codes)] for y in range(rows) for x in range(columns)]
            else:
                for unit_y in range(units[1]):
                    for unit_x in range(units[0]):
                        groups.append([
                            (i, (unit_y * frame[i][2] + y) * units[0] * frame[i][1] + unit_x * frame[i][1] + x, codes)
                            for i, codes in chosen for y in range(frame[i][2]) for x in range(frame[i][1])
                        ])
            following = re.compile(rb"\xff[^\x00\xd0-\xd7\xff]").search(data, at)
            if not following:
                raise ValueError("data ends early")
            stretches = re.split(rb"\xff+[\xd0-\xd7]", data[at : following.start()])
            at = following.start()
            per = restart or len(groups)
            if len(stretches) < -(-len(groups) // per):
                raise ValueError("data ends early")
            for number in range(-(-len(groups) // per)):
                order = [(i, block, tables[codes >> 4], tables[16 | codes & 15]) for group in groups[number * per : (number + 1) * per] for i, block, codes in group]
                _read_blocks(stretches[number].replace(b"\xff\x00", b"\xff"), order, parts)
    if frame is None:
        raise ValueError("no image")
    cosines, planes = _cosines(), []
    for coefficients, (_, across, down, step) in zip(parts, frame):
        scaled = np.empty(64)
        scaled[ZIGZAG] = steps[step]
        blocks = cosines @ (coefficients * scaled).reshape(-1, 8, 8) @ cosines.T
        plane = blocks.reshape(units[1] * down, units[0] * across, 8, 8).swapaxes(1, 2).reshape(units[1] * down * 8, -1)
        plane = np.clip(np.rint(plane + 128), 0, 255)[: -(-height * down // most_down), : -(-width * across // most_across)]
        planes.append(_widen(_widen(plane, most_down // down, 0), most_across // across, 1)[:height, :width])
    if len(planes) == 1:
        return np.repeat(planes[0][:, :, None], 3, axis=2).astype(np.uint8)
    if plain_rgb:
        rgb = np.stack(planes, axis=2)
    else:
        light, blue, red = planes[0], planes[1] - 128, planes[2] - 128
        rgb = np.stack([light + 1.402 * red, light - 0.344136 * blue - 0.714136 * red, light + 1.772 * blue], axis=2)
    return np.clip(np.rint(rgb), 0, 255).astype(np.uint8)


def decode_jpeg_rgb(data: bytes | None) -> np.ndarray | None:
    """Decode JPEG bytes to an ``(h, w, 3)`` uint8 RGB array, or None if they do not decode."""
    if not data or data[:3] != JPEG_SIGNATURE:
        return None
    try:
        return _decode(data)
    except (ValueError, IndexError, KeyError, StopIteration, struct.error):
        return None
