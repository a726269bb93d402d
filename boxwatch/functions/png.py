"""A small PNG decoder for 8-bit images, used inside tasks (no imaging library is required).

It follows the PNG specification: chunks, zlib-compressed scanlines, the
five per-row filters and interlacing.  Bit depths other than 8 are reported
as undecodable.  Output is always RGB.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# First row, first column, row step and column step of each pass, by interlace method.
PASSES = {
    0: [(0, 0, 1, 1)],
    1: [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)],
}


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray | None:
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        row = raw[y * (stride + 1):(y + 1) * (stride + 1)]
        kind, line = int(row[0]), row[1:].astype(np.int32)
        if kind == 0:
            recon = line
        elif kind == 2:
            recon = (line + prior) & 0xFF
        elif kind == 1:
            recon = line.copy()
            for x in range(bpp, stride):
                recon[x] = (recon[x] + recon[x - bpp]) & 0xFF
        elif kind == 3:
            recon = line.copy()
            for x in range(stride):
                left = recon[x - bpp] if x >= bpp else 0
                recon[x] = (recon[x] + ((left + prior[x]) >> 1)) & 0xFF
        elif kind == 4:
            recon = line.copy()
            for x in range(stride):
                a = recon[x - bpp] if x >= bpp else 0
                b = prior[x]
                c = prior[x - bpp] if x >= bpp else 0
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                recon[x] = (recon[x] + pred) & 0xFF
        else:
            return None
        out[y] = recon
        prior = recon
    return out


def decode_png(data: bytes | None) -> tuple[int, int, np.ndarray] | None:
    """``(width, height, pixels)`` with pixels an ``(height, width, 3)`` uint8 array, or None."""
    if not data or not data.startswith(SIGNATURE):
        return None
    pos, header, palette, idat, ended = 8, None, None, [], False
    try:
        while pos + 8 <= len(data):
            length, kind = struct.unpack(">I4s", data[pos:pos + 8])
            body = data[pos + 8:pos + 8 + length]
            if len(body) < length or pos + 12 + length > len(data):
                return None
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"PLTE":
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif kind == b"IDAT":
                idat.append(body)
            elif kind == b"IEND":
                ended = True
                break
            pos += 12 + length
        if header is None or not idat or not ended:
            return None
        width, height, depth, color, _, _, interlace = header
        if depth not in (8, 16) or interlace not in PASSES or color not in CHANNELS or width == 0 or height == 0:
            return None
        size = depth // 8
        channels = CHANNELS[color] * size
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except (zlib.error, struct.error, ValueError):
        return None
    sizes = [(len(range(top, height, down)), len(range(left, width, right)))
             for top, left, down, right in PASSES[interlace]]
    if raw.size < sum(h * (w * channels + 1) for h, w in sizes if w):
        return None
    px, start = np.empty((height, width, channels), dtype=np.uint8), 0
    for (top, left, down, right), (h, w) in zip(PASSES[interlace], sizes):
        if not h or not w:
            continue
        rows = _unfilter(raw[start:], h, w * channels, channels)
        if rows is None:
            return None
        px[top::down, left::right] = rows.reshape(h, w, channels)
        start += h * (w * channels + 1)
    px = px[..., ::size]  # the high byte of each sample
    if color == 3:
        if palette is None or px.max() >= len(palette):
            return None
        return width, height, palette[px[..., 0]]
    if color in (0, 4):
        return width, height, np.repeat(px[..., :1], 3, axis=2)
    return width, height, px[..., :3]
